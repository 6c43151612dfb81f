SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 3600000) + 1) * 3600000 * 1000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv,
       count(*)::DOUBLE / count(DISTINCT user_name) AS pv_per_uv
FROM page_hits GROUP BY ts_ms // 3600000
