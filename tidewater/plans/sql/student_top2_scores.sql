WITH r AS (
    SELECT stu_id, score, row_number() OVER (PARTITION BY stu_id ORDER BY score DESC) AS rank
    FROM student_scores WHERE score > 0
), slots AS (
    SELECT DISTINCT stu_id, unnest([1, 2]) AS rank FROM student_scores
)
SELECT s.stu_id, s.rank::INTEGER AS rank, coalesce(r.score, 0.0) AS score
FROM slots s LEFT JOIN r ON s.stu_id = r.stu_id AND s.rank = r.rank
