SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp(((ts // 3600) + 1) * 3600 * 1000000) AS window_end,
       behavior_type, count(*) AS cnt
FROM shop_actions GROUP BY ts // 3600, behavior_type
