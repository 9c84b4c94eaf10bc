WITH r AS (
  SELECT DISTINCT topic, "partition", "offset",
         CASE WHEN "key" IS NOT NULL THEN COALESCE(TRY(decode("key")), replace(regexp_replace(CAST("key" AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g'), '\x22', '"')) END AS k
  FROM event_records
), c AS (SELECT topic, k AS "key", count(*) AS records FROM r GROUP BY topic, k)
SELECT topic, "key", records, records / sum(records) OVER (PARTITION BY topic) AS share FROM c
