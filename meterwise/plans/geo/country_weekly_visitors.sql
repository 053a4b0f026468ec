-- Weekly distinct devices and page views per country of resolved addresses.
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(context_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND CAST(split_part(context_ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(context_ip, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(context_ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(context_ip, '.', 4) AS BIGINT) <= 255
              THEN CAST(split_part(context_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(context_ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(context_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(context_ip, '.', 4) AS BIGINT) END AS num
  FROM web_page_views),
located AS (
  SELECT v.id, v.context_ip, v.anonymous_id, v.timestamp, v.num AS ip_number,
         CASE WHEN v.context_ip IS NULL THEN 'missing' WHEN contains(v.context_ip, ':') THEN 'unsupported'
              WHEN v.num IS NULL THEN 'malformed' WHEN r.ip_start IS NOT NULL THEN 'resolved' ELSE 'no_match' END AS status,
         r.country_code, r.region, r.city, r.latitude, r.longitude
  FROM v LEFT JOIN ip_ranges r ON v.num BETWEEN r.ip_start AND r.ip_end)
SELECT CAST(timestamp AS DATE) - CAST(dayofweek(CAST(timestamp AS DATE)) AS INTEGER) AS week_start, country_code,
       count(DISTINCT anonymous_id) AS visitors, count(*) AS page_views
FROM located WHERE status = 'resolved' AND anonymous_id IS NOT NULL GROUP BY 1, 2
