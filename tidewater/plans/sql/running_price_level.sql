-- Start price plus the running sum of changes, summed as exact decimals.
SELECT p.move_id, p.stock_id, p.ts_ms,
       (i.start_price::DECIMAL(38, 10) + coalesce(sum(p.change::DECIMAL(38, 10))
            OVER (PARTITION BY p.stock_id ORDER BY p.move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::DOUBLE AS level
FROM price_moves p LEFT JOIN instruments i ON p.stock_id = i.stock_id
