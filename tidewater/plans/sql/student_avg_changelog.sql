-- Running means in exact decimals; a changed mean retracts the old one and adds the new one.
WITH r AS (
    SELECT seq, stu_id, score::DECIMAL(18, 4) AS x,
           sum(score::DECIMAL(18, 4)) OVER w AS s, count(*) OVER w AS n
    FROM student_scores WHERE score IS NOT NULL
    WINDOW w AS (PARTITION BY stu_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, true AS is_add, stu_id, (s * 10000)::BIGINT::DOUBLE / (n * 10000)::DOUBLE AS avg_score
FROM r WHERE n = 1 OR x * n <> s
UNION ALL
SELECT seq, false AS is_add, stu_id, ((s - x) * 10000)::BIGINT::DOUBLE / ((n - 1) * 10000)::DOUBLE AS avg_score
FROM r WHERE n > 1 AND x * n <> s
