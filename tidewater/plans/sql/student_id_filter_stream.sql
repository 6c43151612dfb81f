SELECT seq, stu_id, name, score FROM student_scores WHERE stu_id = 'STU-1000000'
