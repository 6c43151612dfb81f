WITH m AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM page_hits WHERE url IS NOT NULL
), w AS (
    SELECT m.*, (ts_ms // 5000) * 5000 - k * 5000 AS ws FROM m, (VALUES (0), (1)) v(k)
)
SELECT url, count(*) AS cnt, ws AS window_start_ms, ws + 10000 AS window_end_ms
FROM w WHERE pm IS NULL OR pm < ws + 10000 GROUP BY url, ws
