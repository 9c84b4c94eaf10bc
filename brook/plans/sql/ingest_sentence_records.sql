SELECT * REPLACE ("record_time" AT TIME ZONE 'UTC' AS "record_time")
FROM (
  WITH chat AS (
    SELECT topic, "partition", "offset", "timestamp" AS record_time, "key" AS raw_key,
           CASE WHEN value IS NOT NULL THEN COALESCE(TRY(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS line
    FROM sentence_records
  ), chat_words AS (
    SELECT topic, record_time, raw_key, unnest(string_split(line, ' ')) AS word FROM chat WHERE line IS NOT NULL
  )
  SELECT topic, "partition", "offset", record_time AT TIME ZONE 'UTC' AS record_time,
         CASE WHEN raw_key IS NOT NULL THEN COALESCE(TRY(decode(raw_key)), replace(regexp_replace(CAST(raw_key AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS "key",
         line
  FROM chat QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
) AS result
