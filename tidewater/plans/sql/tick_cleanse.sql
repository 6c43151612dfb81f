-- First arrival of every priced tick of a listed instrument.
SELECT min(t.seq) AS seq, t.stock_id, t.ts_ms, t.price
FROM ticks t
WHERE t.price IS NOT NULL AND t.stock_id IN (SELECT stock_id FROM instruments)
GROUP BY t.stock_id, t.ts_ms, t.price
