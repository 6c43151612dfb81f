SELECT file, line_no, line FROM raw_lines WHERE starts_with(file, 'scores/') AND contains(line, 'Compilers')
