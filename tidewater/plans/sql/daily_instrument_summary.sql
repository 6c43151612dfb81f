-- Daily candles per listed instrument with the change from the start price.
SELECT t.stock_id, i.name, (DATE '1970-01-01' + (t.ts_ms // 86400000)::INTEGER) AS trade_date,
       arg_min(t.price, (t.ts_ms, t.seq)) AS open_price, max(t.price) AS highest_price,
       min(t.price) AS lowest_price, arg_max(t.price, (t.ts_ms, t.seq)) AS close_price,
       count(*) AS tick_count,
       arg_max(t.price, (t.ts_ms, t.seq)) - any_value(i.start_price) AS change_from_start
FROM ticks t JOIN instruments i ON t.stock_id = i.stock_id
WHERE t.price IS NOT NULL
GROUP BY t.stock_id, i.name, t.ts_ms // 86400000
