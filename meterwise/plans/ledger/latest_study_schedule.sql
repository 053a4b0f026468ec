SELECT study_id, schedule_id, duration_minutes,
       CASE WHEN duration_minutes > 0 THEN duration_minutes || ' Minutes' END AS study_duration
FROM study_schedules AS s
WHERE NOT is_deleted
  AND schedule_id = (SELECT max(schedule_id) FROM study_schedules AS o WHERE o.study_id = s.study_id AND NOT o.is_deleted)
