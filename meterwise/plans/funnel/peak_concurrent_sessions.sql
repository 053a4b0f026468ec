-- Open sessions at each hour's start and at each session's start, and the greatest of them.
WITH s AS (SELECT session_start_tstamp AT TIME ZONE 'UTC' AS a, session_end_tstamp AT TIME ZONE 'UTC' AS b FROM web_sessions WHERE session_end_tstamp > session_start_tstamp),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(b) - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM s),
moments AS (SELECT h AS t FROM hours UNION SELECT a FROM s),
counted AS (SELECT t, count(s.a) AS n FROM moments LEFT JOIN s ON s.a <= t AND s.b > t GROUP BY t)
SELECT date_trunc('hour', t) AT TIME ZONE 'UTC' AS hour, max(n) AS peak_sessions FROM counted GROUP BY ALL
