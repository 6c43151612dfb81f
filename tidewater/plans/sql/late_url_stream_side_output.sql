-- Clicks in 24 deliveries; a delivery sees the largest event time of earlier ones, and a row is too late a minute after its window closed.
WITH h AS (
    SELECT *, 24 * (seq - (SELECT min(seq) FROM page_hits)) // (SELECT max(seq) - min(seq) + 1 FROM page_hits) AS d FROM page_hits
), m AS (
    SELECT d, max(t) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
    FROM (SELECT d, max(ts_ms) AS t FROM h WHERE url IS NOT NULL GROUP BY d)
)
SELECT seq, user_name, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, ts_ms
FROM h JOIN m USING (d)
WHERE url IS NOT NULL AND wm >= ((ts_ms - 5000) // 10000) * 10000 + 15000 + 59999
