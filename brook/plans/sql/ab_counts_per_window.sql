SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start")
FROM (
  WITH raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS record_time, "key" AS raw_key, value AS raw_value,
           COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) AS payload
    FROM event_records
  ), obj AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc FROM raw
  ), fields AS (
    SELECT *, json_extract_string(doc, '$.EventName') AS event_name,
           json_extract_string(doc, '$.EventTime') AS event_time_text,
           json_extract_string(doc, '$.Value') AS event_value
    FROM obj
  ), ev AS (
    SELECT *, CASE WHEN regexp_full_match(event_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                   THEN TRY_CAST(event_time_text AS TIMESTAMP) END AS event_time
    FROM fields
  ), events AS (
    SELECT *, epoch_us(record_time) - epoch_us(event_time) AS lag_us FROM ev
  ), distinct_events AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
  ), valid AS (
    SELECT *, CAST(event_value AS BIGINT) AS serial FROM events
    WHERE event_name IS NOT NULL AND event_time IS NOT NULL AND regexp_full_match(event_value, '[0-9]+')
  )
  SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
         count(*) FILTER (WHERE event_name = 'A') AS a_count, count(*) FILTER (WHERE event_name = 'B') AS b_count,
         CASE WHEN count(*) FILTER (WHERE event_name = 'B') > 0
              THEN (count(*) FILTER (WHERE event_name = 'A')) / (count(*) FILTER (WHERE event_name = 'B')) END AS ratio
  FROM events WHERE event_time IS NOT NULL AND event_name IN ('A', 'B') GROUP BY 1
) AS result
