SELECT seq, course,
       count(*) OVER (PARTITION BY course ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM course_scores WHERE contains(student, 'Compilers') OR contains(course, 'Compilers')
