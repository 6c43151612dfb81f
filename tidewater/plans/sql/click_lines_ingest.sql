WITH p AS (
    SELECT file, line_no, string_split(line, ',') AS parts FROM raw_lines WHERE starts_with(file, 'clicks/')
), t AS (
    SELECT file, line_no, len(parts) AS n,
           regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
           regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
           regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts
    FROM p
)
SELECT file, line_no, user_name, url, ts::BIGINT AS ts_ms FROM t
WHERE n = 3 AND user_name <> '' AND url <> '' AND regexp_matches(ts, '^[+-]?[0-9]+$')
