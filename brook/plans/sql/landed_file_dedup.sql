WITH f AS (
  SELECT path, modified, content FROM landed_files WHERE NOT regexp_matches(path, '(^|/)[._][^/]*$') AND content <> ''
), r AS (
  SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modified, path) AS original_path FROM f
)
SELECT path, original_path FROM r WHERE path <> original_path
