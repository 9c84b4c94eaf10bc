SELECT * REPLACE ("b_time" AT TIME ZONE 'UTC' AS "b_time", "a_time" AT TIME ZONE 'UTC' AS "a_time")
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
  , a AS (SELECT serial, min(event_time) AS t FROM valid WHERE event_name = 'A' GROUP BY serial),
  b AS (SELECT serial, min(event_time) AS t FROM valid WHERE event_name = 'B' GROUP BY serial),
  m AS (
    SELECT b.serial AS b_serial, b.t AS b_time, a.serial AS a_serial, a.t AS a_time,
           row_number() OVER (PARTITION BY b.serial ORDER BY a.t DESC NULLS LAST, a.serial DESC NULLS LAST) AS rn
    FROM b LEFT JOIN a ON a.t <= b.t
  )
  SELECT b_serial, b_time, a_serial, a_time, epoch_us(b_time) - epoch_us(a_time) AS gap_us FROM m WHERE rn = 1
) AS result
