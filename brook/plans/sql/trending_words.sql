SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start")
FROM (
  WITH chat AS (
    SELECT topic, "partition", "offset", "timestamp" AS record_time, "key" AS raw_key,
           CASE WHEN value IS NOT NULL THEN COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS line
    FROM sentence_records
  ), chat_words AS (
    SELECT topic, record_time, raw_key, unnest(string_split(line, ' ')) AS word FROM chat WHERE line IS NOT NULL
  )
  , counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, record_time AT TIME ZONE 'UTC') AS window_start, word, count(*) AS n
    FROM chat_words GROUP BY ALL
  ), rises AS (
    SELECT c.window_start, c.word, c.n, COALESCE(p.n, 0) AS previous_n, c.n - COALESCE(p.n, 0) AS rise
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 10 MINUTE
    WHERE c.window_start > (SELECT min(window_start) FROM counts)
  )
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, word) AS INTEGER) AS rank,
         word, n, previous_n, rise
  FROM rises WHERE n >= 10 AND rise > 0
  QUALIFY rank <= 20
) AS result
