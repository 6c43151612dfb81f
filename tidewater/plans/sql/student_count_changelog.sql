WITH c AS (
    SELECT seq, stu_id, count(*) OVER (PARTITION BY stu_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM student_scores
)
SELECT seq, true AS is_add, stu_id, n AS cnt FROM c
UNION ALL
SELECT seq, false AS is_add, stu_id, n - 1 AS cnt FROM c WHERE n > 1
