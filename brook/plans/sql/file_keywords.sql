WITH files AS (
  SELECT path, content FROM landed_files WHERE NOT regexp_matches(path, '(^|/)[._][^/]*$')
), lines AS (
  SELECT path, unnest(CASE WHEN content = '' THEN []::VARCHAR[]
                           ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS value
  FROM files
), words AS (
  SELECT path, unnest(string_split(value, ' ')) AS word FROM lines
), counts AS (
  SELECT path, word, count(*) AS n FROM words GROUP BY ALL
), scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files,
         n * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
  FROM counts
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, n, files, score
FROM scored WHERE round(score, 9) > 0
QUALIFY rank <= 10
