WITH p AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS parts
    FROM raw_lines WHERE starts_with(file, 'students/')
)
SELECT parts[1] AS stu_id, count(*) AS cnt FROM p
WHERE len(parts) = 4 AND regexp_matches(parts[3], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
  AND regexp_matches(parts[4], '^[+-]?[0-9]+$')
GROUP BY 1
