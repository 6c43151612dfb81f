-- Emission 1: best on-time row; each late row adds an emission over all kept rows so far.
WITH m AS (
    SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
           (ts_s // 10) * 10 AS ws
    FROM course_scores WHERE score IS NOT NULL
), s AS (
    SELECT *, CASE WHEN pm IS NULL OR pm - 3 < ws + 10 THEN 'on_time'
                   WHEN pm - 3 < ws + 10 + 30 THEN 'late' ELSE 'dropped' END AS status
    FROM m
), k AS (SELECT * FROM s WHERE status <> 'dropped'),
on_time AS (
    SELECT student, ws, 1 AS emission, arg_max(course, (score, -seq)) AS course, max(score) AS score,
           arg_max(ts_s, (score, -seq)) AS ts_s
    FROM k WHERE status = 'on_time' GROUP BY student, ws
), late AS (
    SELECT l.student, l.ws,
           (CASE WHEN EXISTS (SELECT 1 FROM k o WHERE o.student = l.student AND o.ws = l.ws AND o.status = 'on_time') THEN 1 ELSE 0 END
            + (SELECT count(*) FROM k x WHERE x.student = l.student AND x.ws = l.ws AND x.status = 'late' AND x.seq <= l.seq)) AS emission,
           (SELECT arg_max(course, (score, -seq)) FROM k x WHERE x.student = l.student AND x.ws = l.ws AND x.seq <= l.seq) AS course,
           (SELECT max(score) FROM k x WHERE x.student = l.student AND x.ws = l.ws AND x.seq <= l.seq) AS score,
           (SELECT arg_max(ts_s, (score, -seq)) FROM k x WHERE x.student = l.student AND x.ws = l.ws AND x.seq <= l.seq) AS ts_s
    FROM k l WHERE l.status = 'late'
)
SELECT student, make_timestamp(ws * 1000000) AS window_start, emission::INTEGER AS emission, course, score, ts_s
FROM (SELECT * FROM on_time UNION ALL SELECT * FROM late)
