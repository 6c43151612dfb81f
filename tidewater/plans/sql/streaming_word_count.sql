WITH l AS (
    SELECT file, line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM raw_lines WHERE starts_with(file, 'words/')
), t AS (
    SELECT file, line_no, (i - 1)::INTEGER AS pos, words[i] AS word FROM l, range(1, len(words) + 1) r(i)
)
SELECT file, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
