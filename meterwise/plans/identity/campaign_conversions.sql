-- Paying visitors credited to campaigns.
WITH e AS (
  SELECT anonymous_id AS alias, user_id AS next_alias, received_at FROM product_events
  UNION ALL SELECT user_id, NULL, received_at FROM product_events
  UNION ALL SELECT anonymous_id, user_id, received_at FROM web_page_views
  UNION ALL SELECT user_id, NULL, received_at FROM web_page_views
  UNION ALL SELECT previous_id, user_id, received_at FROM alias_calls
  UNION ALL SELECT user_id, NULL, received_at FROM alias_calls),
ee AS (SELECT * FROM e WHERE alias IS NOT NULL),
ranked AS (
  SELECT alias, next_alias, row_number() OVER (PARTITION BY alias ORDER BY received_at, next_alias) AS rn
  FROM ee WHERE next_alias IS NOT NULL),
par AS (
  SELECT a.alias, r.next_alias AS parent, a.first_seen_at
  FROM (SELECT alias, min(received_at) AS first_seen_at FROM ee GROUP BY alias) a
  LEFT JOIN ranked r ON r.alias = a.alias AND r.rn = 1),
p AS (SELECT alias, coalesce(parent, alias) AS hop FROM par),
m AS (
  SELECT h1.alias, h10.hop AS mapped_visitor_id
  FROM p h1 JOIN p h2 ON h2.alias = h1.hop JOIN p h3 ON h3.alias = h2.hop JOIN p h4 ON h4.alias = h3.hop
  JOIN p h5 ON h5.alias = h4.hop JOIN p h6 ON h6.alias = h5.hop JOIN p h7 ON h7.alias = h6.hop
  JOIN p h8 ON h8.alias = h7.hop JOIN p h9 ON h9.alias = h8.hop JOIN p h10 ON h10.alias = h9.hop), ev AS (
  SELECT anonymous_id, user_id, received_at, event, event_text, id, CAST(NULL AS VARCHAR) AS url, referrer,
         CAST(NULL AS VARCHAR) AS utm_content, CAST(NULL AS VARCHAR) AS utm_medium, CAST(NULL AS VARCHAR) AS utm_campaign,
         CAST(NULL AS VARCHAR) AS utm_source, CAST(NULL AS VARCHAR) AS utm_term
  FROM product_events
  UNION ALL
  SELECT anonymous_id, NULL, received_at, 'website_page', title, id, url, referrer, context_campaign_content,
         context_campaign_medium, context_campaign_name, context_campaign_source, context_campaign_term
  FROM web_page_views),
att AS (
  SELECT strftime(ev.received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || '_' || ev.id AS event_id,
         ev.anonymous_id, m.mapped_visitor_id, ev.received_at, ev.event, ev.event_text, ev.id AS event_uuid, ev.url,
         ev.referrer, ev.utm_content, ev.utm_medium, ev.utm_campaign, ev.utm_source, ev.utm_term
  FROM ev JOIN m ON m.alias = coalesce(ev.user_id, ev.anonymous_id)),
buy AS (SELECT mapped_visitor_id AS v, min(received_at) AS moment FROM att WHERE event = 'payment_submitted' GROUP BY 1),
t AS (
  SELECT mapped_visitor_id AS v, event_id, trim(lower(utm_campaign), ' ') AS campaign, min(received_at) AS moment
  FROM att WHERE event = 'website_page' AND trim(utm_campaign, ' ') <> '' GROUP BY ALL),
c AS (
  SELECT t.v, campaign, row_number() OVER (PARTITION BY t.v ORDER BY event_id, campaign) AS i, count(*) OVER (PARTITION BY t.v) AS n
  FROM t JOIN buy ON buy.v = t.v AND t.moment < buy.moment),
g AS (SELECT campaign, count(*) FILTER (i = 1) AS f, count(*) FILTER (i = n) AS l, sum(1.0 / n) AS e FROM c GROUP BY campaign)
SELECT t.campaign, count(DISTINCT t.v) AS visitors, coalesce(any_value(f), 0) AS first_touch, coalesce(any_value(l), 0) AS last_touch,
       coalesce(any_value(e), 0) AS equal_share
FROM t LEFT JOIN g ON g.campaign = t.campaign GROUP BY t.campaign
