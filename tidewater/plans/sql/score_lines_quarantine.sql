WITH t AS (
    SELECT file, line_no, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM raw_lines WHERE starts_with(file, 'scores/')
), p AS (
    SELECT *, regexp_split_to_array(text, ' +') AS parts FROM t WHERE NOT starts_with(text, '-')
)
SELECT file, line_no, line FROM p
WHERE NOT (len(parts) = 4 AND coalesce(regexp_matches(parts[3], '^[0-9]+$'), false)
           AND coalesce(regexp_matches(parts[4], '^[0-9]+$'), false) AND try_cast(parts[3] AS INTEGER) IS NOT NULL)
