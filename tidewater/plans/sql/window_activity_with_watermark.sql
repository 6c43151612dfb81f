-- Window counts with the first watermark (after a row) that reaches window_end - 1.
WITH m AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5001 AS wm,
           (ts_ms // 10000) * 10000 AS ws
    FROM page_hits
), c AS (
    SELECT user_name, ws, ws + 10000 AS we, count(*) AS clicks
    FROM m WHERE pm IS NULL OR pm - 5000 < ws + 10000 GROUP BY user_name, ws
)
SELECT c.user_name, c.ws AS window_start_ms, c.we AS window_end_ms, c.clicks,
       (SELECT min(wm) FROM m WHERE m.wm >= c.we - 1) AS close_watermark_ms
FROM c
