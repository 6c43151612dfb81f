SELECT seq, student, course, score FROM course_scores WHERE score > 60
