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
, per_line AS (
  SELECT path, count(*) AS lines, sum(len(string_split(value, ' '))) AS words FROM lines GROUP BY path
)
SELECT f.path, COALESCE(p.lines, 0) AS lines, COALESCE(p.words, 0) AS words, octet_length(encode(f.content)) AS bytes,
       contains(f.content, chr(13) || chr(10)) AS crlf
FROM files f LEFT JOIN per_line p USING (path)
