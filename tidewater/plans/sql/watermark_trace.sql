WITH m AS (
    SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM page_hits
)
SELECT seq, ts_ms, greatest(coalesce(pm, ts_ms), ts_ms) - 2001 AS watermark_ms,
       CASE WHEN pm > ts_ms THEN pm - ts_ms ELSE 0 END::BIGINT AS lag_ms
FROM m
