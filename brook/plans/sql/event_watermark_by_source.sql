SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start", "window_end" AT TIME ZONE 'UTC' AS "window_end")
FROM (
  WITH raw AS (
    SELECT source, topic, "partition", "offset", "timestamp" AS record_time, value AS raw_value,
           COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) AS payload
    FROM source_event_records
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
  ), clocked AS (
    SELECT *, max(event_time) OVER (PARTITION BY source ORDER BY epoch_us(record_time)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM events WHERE event_time IS NOT NULL
  ), w AS (
    SELECT event_name, reached, time_bucket(INTERVAL 1 SECOND, event_time) - k * INTERVAL 1 SECOND AS s FROM clocked, range(2) r(k)
  )
  SELECT s AS window_start, s + INTERVAL 2 SECOND AS window_end, event_name, count(*) AS n
  FROM w WHERE reached IS NULL OR reached < s + INTERVAL 7 SECOND GROUP BY ALL
) AS result
