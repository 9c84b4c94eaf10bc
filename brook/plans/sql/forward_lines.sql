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
SELECT 'lines.forwarded' AS topic, value FROM lines
