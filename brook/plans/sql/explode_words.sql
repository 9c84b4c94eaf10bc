SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
FROM (
  WITH socket_words AS (
    SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
  )
  SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", word FROM socket_words
) AS result
