-- The newest record of each course counts; equal means share a rank.
WITH f AS (
    SELECT student, course, arg_max(score, (ts_s, seq)) AS score FROM course_scores WHERE score IS NOT NULL GROUP BY student, course
), c AS (
    SELECT student, count(*) AS courses, count(*) FILTER (score >= 60) AS passed, sum(score)::DOUBLE / count(*) AS avg_final FROM f GROUP BY student
)
SELECT *, CASE WHEN avg_final >= 90 THEN 'Good' WHEN avg_final >= 80 THEN 'Fair' WHEN avg_final >= 60 THEN 'Pass' ELSE 'Fail' END AS level,
       rank() OVER (ORDER BY avg_final DESC) AS rank
FROM c
