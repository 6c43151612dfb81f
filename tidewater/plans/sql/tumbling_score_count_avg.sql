WITH m AS (
    SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (ts_s // 10) * 10 + 10 AS we
    FROM student_scores
)
SELECT stu_id, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt, avg(score) AS avg_score
FROM m WHERE pm IS NULL OR pm - 3 < we GROUP BY stu_id, we
