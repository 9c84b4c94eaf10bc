SELECT * REPLACE ("event_time" AT TIME ZONE 'UTC' AS "event_time", "corrected_time" AT TIME ZONE 'UTC' AS "corrected_time")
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
  ), once AS (
    SELECT * FROM ev WHERE event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
  ), near AS (
    SELECT *, list_sort(list(epoch_us(event_time) - epoch_us(record_time)) OVER (
             PARTITION BY source ORDER BY record_time, topic, "partition", "offset" ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING)) AS errors
    FROM once
  ), clocked AS (
    SELECT *, CAST(60 * floor((errors[(len(errors) + 1) // 2] + 30000000) / 60000000) AS BIGINT) AS clock_error_s FROM near
  )
  SELECT source, topic, "partition", "offset", event_name, event_time, clock_error_s,
         event_time - to_seconds(clock_error_s) AS corrected_time
  FROM clocked
) AS result
