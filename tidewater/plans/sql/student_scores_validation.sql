SELECT seq, stu_id, name, score, ts_s FROM student_scores WHERE score IS NOT NULL
