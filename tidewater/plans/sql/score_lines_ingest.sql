WITH t AS (
    SELECT file, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM raw_lines WHERE starts_with(file, 'scores/')
), p AS (
    SELECT file, line_no, regexp_split_to_array(text, ' +') AS parts FROM t WHERE NOT starts_with(text, '-')
)
SELECT file, line_no, parts[1] AS student, parts[2] AS course, parts[3]::INTEGER AS score, parts[4]::BIGINT AS ts_s
FROM p WHERE len(parts) = 4 AND regexp_matches(parts[3], '^[0-9]+$') AND regexp_matches(parts[4], '^[0-9]+$')
