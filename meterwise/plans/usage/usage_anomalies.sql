-- Entity-days far from the same weekday's totals of the eight weeks before.
WITH daily AS (
  SELECT coalesce(nullif(account_id, ''), organization_id) AS entity_id, CAST(timestamp_hour AT TIME ZONE 'UTC' AS DATE) AS day, round(sum(usage_total), 6) AS usage_total
  FROM usage_hours GROUP BY ALL HAVING sum(usage_total) IS NOT NULL),
near AS (
  SELECT d.*, b.usage_total AS earlier FROM daily d JOIN daily b ON b.entity_id = d.entity_id AND date_diff('day', b.day, d.day) IN (7, 14, 21, 28, 35, 42, 49, 56)),
expected AS (SELECT entity_id, day, usage_total, median(earlier) AS expected, list(earlier) AS earlier FROM near GROUP BY ALL HAVING count(*) >= 4),
spread AS (SELECT * EXCLUDE (earlier), list_median(list_transform(earlier, lambda x: abs(x - expected))) AS spread FROM expected)
SELECT entity_id, day, usage_total, expected, spread FROM spread WHERE abs(usage_total - expected) > 5 * spread
