WITH words AS (
  SELECT "timestamp" AS arrived, unnest(string_split(value, ' ')) AS word FROM socket_lines
), last_hour AS (
  SELECT date_trunc('minute', max("timestamp")) - INTERVAL 59 MINUTE AS starts FROM socket_lines
)
SELECT CASE WHEN arrived >= starts THEN date_trunc('second', arrived) ELSE date_trunc('minute', arrived) END AS period_start,
       CASE WHEN arrived >= starts THEN 1 ELSE 60 END AS period_s, word, count(*) AS n
FROM words, last_hour GROUP BY ALL
