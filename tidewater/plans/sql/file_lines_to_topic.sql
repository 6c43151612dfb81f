SELECT regexp_replace(line, '\r$', '') AS msg_value FROM raw_lines WHERE starts_with(file, 'clicks/')
