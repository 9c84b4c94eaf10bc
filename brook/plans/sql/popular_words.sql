WITH files AS (
  SELECT path, modified, content FROM landed_files WHERE NOT regexp_matches(path, '(^|/)[._][^/]*$')
), lines AS (
  SELECT path, unnest(l) AS value, generate_subscripts(l, 1) AS line_no
  FROM (SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS l
        FROM files)
), words AS (
  SELECT unnest(string_split(value, ' ')) AS word FROM lines
)
, kept AS (SELECT word FROM words WHERE word NOT IN (SELECT value FROM stop_words WHERE value IS NOT NULL)),
c AS (SELECT word, count(*) AS n FROM kept GROUP BY word HAVING count(*) >= 10)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM c ORDER BY n DESC, word LIMIT 20
