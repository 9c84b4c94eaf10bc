SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
FROM (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType, "key", value
  FROM event_records WHERE regexp_full_match(topic, 'plant\.events\.(eu|replay)')
) AS result
