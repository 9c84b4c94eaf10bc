WITH chat AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_time, "key" AS raw_key,
         CASE WHEN value IS NOT NULL THEN COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS line
  FROM sentence_records
), chat_words AS (
  SELECT topic, record_time, raw_key, unnest(string_split(line, ' ')) AS word FROM chat WHERE line IS NOT NULL
)
, c AS (SELECT topic, word, count(*) AS n FROM chat_words GROUP BY ALL)
SELECT topic, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 20
