-- Ticks whose price beats every earlier price of the instrument and zero.
WITH m AS (
    SELECT seq, stock_id, ts_ms, price,
           max(price) OVER (PARTITION BY stock_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM ticks WHERE price IS NOT NULL
)
SELECT seq, stock_id, ts_ms, price FROM m WHERE price > greatest(coalesce(best, 0), 0)
