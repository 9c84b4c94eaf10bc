SELECT event_id, event_type AS "key",
  '{' || concat_ws(',',
     CASE WHEN event_type IS NOT NULL THEN '"EventName":' || to_json(event_type) END,
     CASE WHEN ts IS NOT NULL THEN '"EventTime":"' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '"' END,
     CASE WHEN event_id IS NOT NULL THEN '"Value":"' || CAST(event_id AS VARCHAR) || '"' END) || '}' AS value
FROM events
