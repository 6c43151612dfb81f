SELECT seq, stu_id, name, score, round((score / 100 * 150)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS changed_score
FROM student_scores
