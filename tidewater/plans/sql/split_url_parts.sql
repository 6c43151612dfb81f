-- Pieces of each non-null URL split at '?', trailing empty pieces dropped, with UTF-16 lengths (ASCII here).
WITH p AS (
    SELECT seq, user_name, url,
           CASE WHEN url = '' THEN [''] WHEN rtrim(url, '?') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(url, '?'), '?') END AS parts
    FROM page_hits WHERE url IS NOT NULL
)
SELECT seq, (i - 1)::INTEGER AS pos, user_name, url, parts[i] AS word, length(parts[i])::INTEGER AS len
FROM p, range(1, len(parts) + 1) r(i)
