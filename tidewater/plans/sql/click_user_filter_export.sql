WITH p AS (
    SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS parts
    FROM raw_lines WHERE starts_with(file, 'clicks/')
), t AS (
    SELECT file, line_no, len(parts) AS n, parts[1] AS user_name, parts[2] AS url,
           regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS ts
    FROM p
)
SELECT file, line_no, user_name, url, ts::BIGINT AS ts_ms FROM t
WHERE n = 3 AND regexp_matches(ts, '^[+-]?[0-9]+$') AND user_name = 'guest'
