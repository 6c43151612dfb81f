WITH p AS (
    SELECT regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t]+') AS parts
    FROM raw_lines WHERE starts_with(file, 'grades/')
), v AS (
    SELECT parts[1]::DECIMAL(20, 6) AS g, parts[2]::DECIMAL(20, 6) AS c FROM p
    WHERE len(parts) = 2 AND regexp_matches(parts[1], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
      AND regexp_matches(parts[2], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
)
SELECT coalesce(sum(g * c), 0)::DOUBLE AS weighted_sum, count(*) AS lines_used FROM v
