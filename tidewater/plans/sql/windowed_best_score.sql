WITH m AS (
    SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (ts_s // 10) * 10 AS ws
    FROM course_scores WHERE score IS NOT NULL
)
SELECT student, make_timestamp(ws * 1000000) AS window_start,
       arg_max(course, (score, -seq)) AS course, max(score) AS score,
       arg_max(ts_s, (score, -seq)) AS ts_s, arg_max(seq, (score, -seq)) AS seq
FROM m WHERE pm IS NULL OR pm < ws + 10 GROUP BY student, ws
