SELECT course, count(score) AS records,
       count(DISTINCT CASE WHEN score IS NOT NULL THEN student END) AS students, avg(score) AS avg_score
FROM course_scores GROUP BY course
