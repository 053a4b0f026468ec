-- Every day of the metered period.
SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT CAST(timestamp_hour AT TIME ZONE 'UTC' AS DATE) AS d FROM usage_hours)
