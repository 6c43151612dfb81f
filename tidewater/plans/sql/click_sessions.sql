-- Visits end where a user has no click for more than thirty minutes.
WITH h AS (
    SELECT seq, user_name, ts_ms, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
           coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) > 1800000, true) AS opens
    FROM page_hits
), v AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS visit FROM h
)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks, count(DISTINCT url) AS pages,
       first(url ORDER BY ts_ms, seq) FILTER (url IS NOT NULL) AS entry_url, last(url ORDER BY ts_ms, seq) FILTER (url IS NOT NULL) AS exit_url
FROM v GROUP BY user_name, visit
