-- Unrounded one-minute candles over every priced tick.
SELECT stock_id,
       make_timestamp((ts_ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 60000) + 1) * 60000 * 1000) AS window_end,
       arg_min(price, (ts_ms, seq)) AS open_price, max(price) AS highest_price,
       min(price) AS lowest_price, arg_max(price, (ts_ms, seq)) AS close_price,
       count(*) AS tick_count
FROM ticks WHERE price IS NOT NULL
GROUP BY stock_id, ts_ms // 60000
