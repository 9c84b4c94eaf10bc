SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start", "window_end" AT TIME ZONE 'UTC' AS "window_end")
FROM (
  WITH chat AS (
    SELECT topic, "partition", "offset", "timestamp" AS record_time, "key" AS raw_key,
           CASE WHEN value IS NOT NULL THEN COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS line
    FROM sentence_records
  ), chat_words AS (
    SELECT topic, record_time, raw_key, unnest(string_split(line, ' ')) AS word FROM chat WHERE line IS NOT NULL
  )
  , w AS (
    SELECT word, time_bucket(INTERVAL 5 SECOND, record_time AT TIME ZONE 'UTC') - k * INTERVAL 5 SECOND AS s
    FROM chat_words, range(2) r(k)
  )
  SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, word, count(*) AS n FROM w GROUP BY ALL
) AS result
