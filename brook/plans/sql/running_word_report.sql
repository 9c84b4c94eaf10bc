WITH socket_words AS (
  SELECT "timestamp", unnest(string_split(value, ' ')) AS word FROM socket_lines WHERE value IS NOT NULL
)
SELECT word, count(*) AS n FROM socket_words GROUP BY word
