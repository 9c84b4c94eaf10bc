SELECT * REPLACE ("started_at" AT TIME ZONE 'UTC' AS "started_at", "ended_at" AT TIME ZONE 'UTC' AS "ended_at")
FROM (
  WITH raw AS (
    SELECT source, topic, "partition", "offset", "timestamp" AS record_time, value AS raw_value,
           COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) AS payload
    FROM source_event_records
  ), obj AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc FROM raw
  ), fields AS (
    SELECT *, json_extract_string(doc, '$.EventName') AS event_name, json_extract_string(doc, '$.EventTime') AS event_time_text FROM obj
  ), ev AS (
    SELECT *, CASE WHEN regexp_full_match(event_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                   THEN TRY_CAST(event_time_text AS TIMESTAMP) END AS event_time
    FROM fields
  ), pairs(on_event, off_event) AS (
    VALUES ('door_open', 'door_close'), ('motor_start', 'motor_stop'), ('valve_open', 'valve_close'), ('belt_jam', 'belt_clear'),
           ('light_on', 'light_off'), ('alarm_set', 'alarm_clear'), ('power_dip', 'power_restore'), ('fan_on', 'fan_off'), ('pump_start', 'pump_stop')
  ), switches AS (
    SELECT source, on_event, event_time AS t, event_name = on_event AS is_on
    FROM ev JOIN pairs ON event_name IN (on_event, off_event) WHERE event_time IS NOT NULL
  ), seen AS (
    SELECT *, lag(is_on) OVER (PARTITION BY source, on_event ORDER BY t, is_on) AS was_on,
           min(CASE WHEN NOT is_on THEN t END) OVER (PARTITION BY source, on_event ORDER BY t, is_on ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_off
    FROM switches
  )
  SELECT source, on_event, t AS started_at, next_off AS ended_at, epoch_us(next_off) - epoch_us(t) AS duration_us
  FROM seen WHERE is_on AND NOT coalesce(was_on, false)
) AS result
