-- Each tick labelled on time or dropped for one-minute windows, with its lag behind the high-water mark.
WITH m AS (
    SELECT seq, stock_id, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms,
           (ts_ms // 60000 + 1) * 60000 AS window_end_ms
    FROM ticks
)
SELECT seq, stock_id, ts_ms, prior_max_ts_ms, window_end_ms,
       CASE WHEN prior_max_ts_ms IS NULL OR prior_max_ts_ms < window_end_ms THEN 'on_time' ELSE 'dropped' END AS status,
       CASE WHEN prior_max_ts_ms > ts_ms THEN prior_max_ts_ms - ts_ms ELSE 0 END::BIGINT AS lag_ms
FROM m
