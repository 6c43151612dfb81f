WITH m AS (
    SELECT seq, ts_s, (ts_s // 10) * 10 + 10 AS window_end_s,
           max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_s
    FROM course_scores WHERE score IS NOT NULL
)
SELECT seq, ts_s, window_end_s, prior_max_ts_s,
       CASE WHEN prior_max_ts_s IS NULL OR prior_max_ts_s - 3 < window_end_s THEN 'on_time'
            WHEN prior_max_ts_s - 3 < window_end_s + 30 THEN 'late' ELSE 'dropped' END AS status
FROM m
