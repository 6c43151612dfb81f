SELECT seq, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM course_scores WHERE contains(student, 'Evquipel0') OR contains(course, 'Evquipel0')
