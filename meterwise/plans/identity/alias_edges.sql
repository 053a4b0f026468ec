-- Alias graph edges: child -> user and user -> NULL per call.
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
  JOIN p h8 ON h8.alias = h7.hop JOIN p h9 ON h9.alias = h8.hop JOIN p h10 ON h10.alias = h9.hop)
SELECT alias, next_alias, received_at FROM ee
