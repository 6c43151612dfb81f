-- Frames of three records per student in event-time order, without records over three seconds behind an earlier arrival.
WITH m AS (
    SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM student_scores
)
SELECT seq, stu_id, make_timestamp(ts_s * 1000000) AS ts, count(*) OVER w AS cnt, avg(score) OVER w AS avg_score
FROM m WHERE pm IS NULL OR ts_s >= pm - 3
WINDOW w AS (PARTITION BY stu_id ORDER BY ts_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
