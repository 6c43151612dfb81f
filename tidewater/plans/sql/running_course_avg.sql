SELECT seq, course,
       avg(score) OVER (PARTITION BY course ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM course_scores WHERE score IS NOT NULL
