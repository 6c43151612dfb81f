-- Words split at single blanks with trailing empty words dropped (JVM String.split).
WITH l AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM raw_lines WHERE starts_with(file, 'words/')
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(words) AS w FROM l) GROUP BY w
