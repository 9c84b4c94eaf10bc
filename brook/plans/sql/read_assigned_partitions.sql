SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
FROM (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType, "key", value
  FROM event_records WHERE (topic = 'plant.events' AND "partition" IN (0, 1)) OR (topic = 'plant.events.eu' AND "partition" = 2)
) AS result
