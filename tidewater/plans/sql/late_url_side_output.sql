-- Rows beyond one minute of allowed lateness for offset 10 s windows with 5 s delay.
WITH m AS (
    SELECT seq, user_name, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           ((ts_ms - 5000) // 10000) * 10000 + 5000 AS ws
    FROM page_hits WHERE url IS NOT NULL
)
SELECT seq, user_name, url, ts_ms FROM m WHERE pm IS NOT NULL AND pm - 5000 >= ws + 10000 + 60000
