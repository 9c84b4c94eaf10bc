SELECT * REPLACE ("first_seen" AT TIME ZONE 'UTC' AS "first_seen")
FROM (
  WITH socket_words AS (
    SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
  )
  SELECT word, min("timestamp") AT TIME ZONE 'UTC' AS first_seen, count(*) AS n FROM socket_words GROUP BY word
) AS result
