WITH m AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (ts_ms // 60000) * 60000 AS ws
    FROM page_hits
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(DISTINCT user_name) AS uv
FROM m WHERE pm IS NULL OR pm < ws + 60000 GROUP BY ws
