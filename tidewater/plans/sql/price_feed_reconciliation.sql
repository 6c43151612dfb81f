-- Last traded price of each minute against the start price plus all changes up to the minute's end.
WITH t AS (
    SELECT stock_id, ts_ms // 60000 * 60000 AS m, arg_max(price, (ts_ms, seq)) AS price
    FROM ticks JOIN instruments USING (stock_id) WHERE isfinite(price) GROUP BY ALL
), i AS (
    SELECT t.*, start_price::DECIMAL(28, 10) + coalesce((SELECT sum(change::DECIMAL(28, 10)) FROM price_moves p
        WHERE p.stock_id = t.stock_id AND p.ts_ms < t.m + 60000 AND isfinite(change)), 0) AS implied
    FROM t JOIN instruments USING (stock_id)
)
SELECT stock_id, make_timestamp(m * 1000) AS minute_start, price AS traded_price, implied::DOUBLE AS implied_price,
       (price::DECIMAL(28, 10) - implied)::DOUBLE AS gap
FROM i
