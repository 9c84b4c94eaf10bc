SELECT * REPLACE ("window_start" AT TIME ZONE 'UTC' AS "window_start", "window_end" AT TIME ZONE 'UTC' AS "window_end")
FROM (
  WITH socket_words AS (
    SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
  )
  , w AS (
    SELECT word, time_bucket(INTERVAL 5 SECOND, "timestamp" AT TIME ZONE 'UTC') - k * INTERVAL 5 SECOND AS s
    FROM socket_words, range(2) r(k)
  )
  SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, word, count(*) AS n FROM w GROUP BY ALL
) AS result
