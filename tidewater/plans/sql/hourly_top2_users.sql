WITH e AS (
    SELECT *, (ts_ms // 1000) * 1000 AS et FROM page_hits
), m AS (
    SELECT *, max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (et // 3600000 + 1) * 3600000 AS we
    FROM e
), c AS (
    SELECT user_name, we, count(url) AS cnt FROM m WHERE pm IS NULL OR pm - 2000 < we GROUP BY user_name, we
), r AS (
    SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, user_name COLLATE "C")::INTEGER AS rank FROM c
)
SELECT user_name, rank, cnt, make_timestamp(we * 1000) AS window_end FROM r WHERE rank <= 2
