WITH chat AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NOT NULL THEN COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS line
  FROM sentence_records
), w AS (
  SELECT topic, "partition", "offset", unnest(string_split(line, ' ')) AS word,
         CAST(generate_subscripts(string_split(line, ' '), 1) AS INTEGER) AS position
  FROM chat WHERE line IS NOT NULL
)
SELECT topic, "partition", "offset", position, word FROM w
WHERE word NOT IN (SELECT value FROM stop_words WHERE value IS NOT NULL)
