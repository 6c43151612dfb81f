SELECT course, CASE WHEN score >= 90 THEN 'Good' WHEN score >= 80 THEN 'Fair' WHEN score >= 60 THEN 'Pass' ELSE 'Fail' END AS level,
       count(*) AS cnt
FROM course_scores WHERE score IS NOT NULL GROUP BY 1, 2
