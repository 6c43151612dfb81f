-- Clicks in 24 deliveries; the watermark moves after each and closes a window when it reaches its last millisecond.
WITH h AS (
    SELECT *, 24 * (seq - (SELECT min(seq) FROM page_hits)) // (SELECT max(seq) - min(seq) + 1 FROM page_hits) AS d,
           (ts_ms // 10000) * 10000 AS ws
    FROM page_hits
), m AS (
    SELECT d, max(t) OVER (ORDER BY d) - 5001 AS after, max(t) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
    FROM (SELECT d, max(ts_ms) AS t FROM h GROUP BY d)
), c AS (
    SELECT user_name, ws, count(*) AS clicks FROM h JOIN m USING (d) WHERE wm IS NULL OR wm < ws + 9999 GROUP BY user_name, ws
)
SELECT user_name, ws AS window_start_ms, ws + 10000 AS window_end_ms, clicks,
       (SELECT min(after) FROM m WHERE after >= c.ws + 9999) AS close_watermark_ms
FROM c
