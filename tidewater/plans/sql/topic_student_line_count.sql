SELECT (row_number() OVER (ORDER BY topic_partition, topic_offset))::VARCHAR AS msg_value
FROM topic_records WHERE topic = 'score-lines' AND contains(msg_value, 'Lumi')
