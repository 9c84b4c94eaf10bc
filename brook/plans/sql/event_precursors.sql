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
  SELECT DISTINCT source, event_name, event_time AS t FROM ev WHERE event_name IS NOT NULL AND event_time IS NOT NULL
), met AS (
  SELECT DISTINCT b.event_name AS earlier_name, e.source, e.event_name, e.t
  FROM once e JOIN once b ON b.source = e.source AND b.t < e.t AND b.t >= e.t - INTERVAL 10 SECOND
), pairs AS (
  SELECT earlier_name, event_name, count(*) AS n FROM met GROUP BY ALL
), named AS (
  SELECT event_name, count(*) AS events FROM once GROUP BY ALL
), preceded AS (
  SELECT earlier_name, sum(n) AS preceded FROM pairs GROUP BY ALL
)
SELECT earlier_name, event_name, n, n / events AS share, (n / events) / (preceded / (SELECT count(*) FROM once)) AS lift
FROM pairs JOIN named USING (event_name) JOIN preceded USING (earlier_name)
