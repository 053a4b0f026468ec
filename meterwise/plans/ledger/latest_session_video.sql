-- Newest undeleted recordings per session with their length labels.
WITH v AS (SELECT session_id, unnest(recordings) AS rec FROM study_sessions),
a AS (SELECT session_id, rec.created_at AS created_at, rec.duration_seconds AS d FROM v WHERE rec.is_deleted = false),
m AS (SELECT *, max(created_at) OVER (PARTITION BY session_id) AS newest FROM a)
SELECT session_id, created_at, d AS video_duration_sec,
       CASE WHEN floor(d / 3600) > 0
              THEN CAST(CAST(floor(d / 3600) AS BIGINT) AS VARCHAR) || 'h' || CAST(CAST(floor(d / 60) AS BIGINT) % 60 AS VARCHAR) || 'm' || CAST(CAST(floor(fmod(d, 60)) AS BIGINT) AS VARCHAR) || 's'
            WHEN CAST(floor(d / 60) AS BIGINT) % 60 > 0
              THEN CAST(CAST(floor(d / 60) AS BIGINT) % 60 AS VARCHAR) || 'm' || CAST(CAST(floor(fmod(d, 60)) AS BIGINT) AS VARCHAR) || 's'
            ELSE CAST(CAST(floor(fmod(d, 60)) AS BIGINT) AS VARCHAR) || 's' END AS video_length,
       CAST(CAST(floor(d / 60) AS BIGINT) AS VARCHAR) || 'm'
         || CAST((6 * ((CAST(round(d * 1e9) AS HUGEINT) * 100 + 30000000000) // 60000000000 - 100 * CAST(floor(d / 60) AS BIGINT)) + 5) // 10 AS VARCHAR)
         || 's' AS video_duration
FROM m WHERE created_at = newest
