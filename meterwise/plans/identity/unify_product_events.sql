-- Product events in the common event shape.
SELECT anonymous_id, context_library_name, context_library_version, event, event_text, first_ab_test, id, loaded_at,
       original_timestamp, received_at, referrer, sent_at, team_id, "timestamp", useragent AS user_agent, user_id, uuid_ts
FROM product_events
