WITH m AS (
    SELECT *, max(score) OVER (PARTITION BY student ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM course_scores WHERE score IS NOT NULL
)
SELECT seq, student, score, course, ts_s FROM m WHERE score > greatest(coalesce(best, 0), 0)
