WITH m AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (ts_ms // 4000) * 4000 AS ws
    FROM page_hits
)
SELECT user_name, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       count(*) AS clicks
FROM m WHERE pm IS NULL OR pm < ws + 4000 GROUP BY user_name, ws
