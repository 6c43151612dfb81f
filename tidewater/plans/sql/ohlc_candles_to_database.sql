-- One-minute candles, no disorder allowed, labelled with the window end in Asia/Shanghai (UTC+8).
WITH priced AS (
    SELECT seq, stock_id, ts_ms, price,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
           (ts_ms // 60000 + 1) * 60000 AS window_end
    FROM ticks WHERE price IS NOT NULL
), kept AS (
    SELECT * FROM priced WHERE prior_max IS NULL OR prior_max < window_end
)
SELECT strftime(make_timestamp(window_end * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stock_time,
       stock_id,
       round(arg_min(price, (ts_ms, seq))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS open_price,
       round(max(price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS highest_price,
       round(min(price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS lowest_price,
       round(arg_max(price, (ts_ms, seq))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS close_price
FROM kept
GROUP BY stock_id, window_end
