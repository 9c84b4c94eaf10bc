WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM event_records
  UNION SELECT DISTINCT topic, "partition", "offset" FROM sentence_records
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM o GROUP BY topic, "partition"
