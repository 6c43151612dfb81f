-- Emission 1: count of on-time rows; each late row re-emits its window with the count so far.
WITH m AS (
    SELECT seq, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           ((ts_ms - 5000) // 10000) * 10000 + 5000 AS ws
    FROM page_hits WHERE url IS NOT NULL
), s AS (
    SELECT *, CASE WHEN pm IS NULL OR pm - 5000 < ws + 10000 THEN 'on_time'
                   WHEN pm - 5000 < ws + 10000 + 60000 THEN 'late' ELSE 'dropped' END AS status
    FROM m
), k AS (
    SELECT *, count(*) OVER w AS n_all,
           count(*) FILTER (WHERE status = 'on_time') OVER w AS n_on,
           count(*) FILTER (WHERE status = 'late') OVER w AS n_late
    FROM s WHERE status <> 'dropped'
    WINDOW w AS (PARTITION BY url, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms,
       (CASE WHEN status = 'on_time' THEN 1 ELSE (CASE WHEN n_on > 0 THEN 1 ELSE 0 END) + n_late END)::INTEGER AS emission,
       max(n_all) AS cnt
FROM k GROUP BY 1, 2, 3, 4
