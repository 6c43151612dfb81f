-- Candles of 1, 5 and 60 minutes; the drop rule is tested per window size.
WITH priced AS (
    SELECT seq, stock_id, ts_ms, price,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM ticks WHERE price IS NOT NULL
), sized AS (
    SELECT p.*, m AS interval_minutes, (ts_ms // (m * 60000)) * (m * 60000) AS ws
    FROM priced p, (VALUES (1), (5), (60)) v(m)
), kept AS (
    SELECT * FROM sized WHERE prior_max IS NULL OR prior_max < ws + interval_minutes * 60000
)
SELECT stock_id, interval_minutes::INTEGER AS interval_minutes,
       make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + interval_minutes * 60000) * 1000) AS window_end,
       round(arg_min(price, (ts_ms, seq))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS open_price,
       round(max(price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS highest_price,
       round(min(price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS lowest_price,
       round(arg_max(price, (ts_ms, seq))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS close_price,
       count(*) AS tick_count
FROM kept
GROUP BY stock_id, interval_minutes, ws
