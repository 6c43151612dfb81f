-- Hourly windows every ten minutes; a click is left out of windows that earlier clicks closed, with five seconds of disorder.
WITH m AS (
    SELECT seq, user_name, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, (ts_ms // 600000) * 600000 AS s,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM page_hits WHERE url IS NOT NULL
), w AS (
    SELECT s - k * 600000 AS ws, user_name, url FROM m, range(6) r(k) WHERE pm IS NULL OR s - k * 600000 + 3600000 > pm - 5000
), t AS (
    SELECT ws, count(*) AS views, count(DISTINCT user_name) AS visitors FROM w GROUP BY ws
), u AS (
    SELECT ws, url, count(*) AS hits, row_number() OVER (PARTITION BY ws ORDER BY count(*) DESC, url) AS rank FROM w GROUP BY ws, url
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end, rank, url, hits, views, visitors
FROM u JOIN t USING (ws) WHERE rank <= 3
