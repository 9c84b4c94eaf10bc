SELECT * REPLACE ("batch_start" AT TIME ZONE 'UTC' AS "batch_start")
FROM (
  WITH socket_words AS (
    SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
  )
  SELECT date_trunc('second', "timestamp" AT TIME ZONE 'UTC') AS batch_start, word, count(*) AS n
  FROM socket_words GROUP BY ALL
) AS result
