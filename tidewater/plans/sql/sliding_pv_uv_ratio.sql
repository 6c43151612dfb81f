WITH m AS (
    SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM page_hits
), w AS (
    SELECT m.*, (ts_ms // 2000) * 2000 - k * 2000 AS ws FROM m, (VALUES (0), (1), (2), (3), (4)) v(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv, count(*)::DOUBLE / count(DISTINCT user_name) AS pv_per_uv
FROM w WHERE pm IS NULL OR pm < ws + 10000 GROUP BY ws
