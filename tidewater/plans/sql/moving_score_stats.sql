SELECT seq, stu_id, make_timestamp(ts_s * 1000000) AS ts, count(*) OVER w AS cnt, avg(score) OVER w AS avg_score
FROM student_scores
WINDOW w AS (PARTITION BY stu_id ORDER BY ts_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
