SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start")
FROM (
  WITH socket_words AS (
    SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
  )
  , c AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp" AT TIME ZONE 'UTC') AS window_start, word, count(*) AS n FROM socket_words GROUP BY ALL
  )
  SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 10
) AS result
