-- Top two positive scores so far per student (0.0 when empty); changed ranks retract and re-add.
WITH base AS (
    SELECT seq, stu_id, score, row_number() OVER (PARTITION BY stu_id ORDER BY seq) AS n
    FROM student_scores WHERE score IS NOT NULL
), tops AS (
    SELECT b.seq, b.stu_id, b.n,
           coalesce((SELECT max(x.score) FROM base x WHERE x.stu_id = b.stu_id AND x.seq <= b.seq AND x.score > 0), 0.0) AS t1,
           coalesce((SELECT score FROM (SELECT x.score FROM base x WHERE x.stu_id = b.stu_id AND x.seq <= b.seq AND x.score > 0
                                        ORDER BY x.score DESC LIMIT 1 OFFSET 1)), 0.0) AS t2
    FROM base b
), d AS (
    SELECT *, lag(t1) OVER (PARTITION BY stu_id ORDER BY seq) AS p1, lag(t2) OVER (PARTITION BY stu_id ORDER BY seq) AS p2 FROM tops
)
SELECT seq, true AS is_add, 1 AS rank, stu_id, t1 AS score FROM d WHERE n = 1 OR t1 <> p1
UNION ALL SELECT seq, true, 2, stu_id, t2 FROM d WHERE n = 1 OR t2 <> p2
UNION ALL SELECT seq, false, 1, stu_id, p1 FROM d WHERE n > 1 AND t1 <> p1
UNION ALL SELECT seq, false, 2, stu_id, p2 FROM d WHERE n > 1 AND t2 <> p2
