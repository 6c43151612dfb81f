SELECT seq, avg(score) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM course_scores WHERE (contains(student, 'Evquipel0') OR contains(course, 'Evquipel0')) AND score IS NOT NULL
