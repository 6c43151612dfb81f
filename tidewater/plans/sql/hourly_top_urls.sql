WITH c AS (
    SELECT ts_ms // 3600000 AS h, url, count(*) AS hits FROM page_hits WHERE url IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY h ORDER BY hits DESC, url COLLATE "C" ASC)::INTEGER AS rank FROM c
)
SELECT make_timestamp(h * 3600000 * 1000) AS window_start, rank, url, hits FROM r WHERE rank <= 3
