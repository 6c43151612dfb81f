-- Every tick that is not the first arrival of a priced tick of a listed instrument, with its reason.
WITH t AS (
    SELECT t.*, i.stock_id IS NOT NULL AS listed FROM ticks t LEFT JOIN instruments i ON t.stock_id = i.stock_id
), firsts AS (
    SELECT min(seq) AS seq FROM t WHERE price IS NOT NULL AND listed GROUP BY stock_id, ts_ms, price
)
SELECT seq, stock_id, ts_ms, price,
       CASE WHEN price IS NULL THEN 'null_price' WHEN NOT listed THEN 'unknown_instrument' ELSE 'repeat' END AS reason
FROM t WHERE seq NOT IN (SELECT seq FROM firsts)
