SELECT stu_id, (sum(score::DECIMAL(38, 10)) / count(score))::DOUBLE AS avg_score FROM student_scores GROUP BY stu_id
