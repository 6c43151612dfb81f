-- Path: text before the first '?', with characters up to U+0020 trimmed from both ends.
SELECT regexp_replace(split_part(url, '?', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS path,
       count(*) AS hits, count(DISTINCT user_name) AS users
FROM page_hits WHERE url IS NOT NULL GROUP BY 1
