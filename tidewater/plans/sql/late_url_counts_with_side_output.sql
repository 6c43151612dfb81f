-- Offset 10 s windows [10k+5, 10k+15) s, delay 5 s, lateness 60 s: last emission counts on-time and late rows.
WITH m AS (
    SELECT seq, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           ((ts_ms - 5000) // 10000) * 10000 + 5000 AS ws
    FROM page_hits WHERE url IS NOT NULL
)
SELECT url, count(*) AS cnt, ws AS window_start_ms, ws + 10000 AS window_end_ms
FROM m WHERE pm IS NULL OR pm - 5000 < ws + 10000 + 60000 GROUP BY url, ws
