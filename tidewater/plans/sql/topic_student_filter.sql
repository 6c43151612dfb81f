WITH p AS (
    SELECT topic_partition, topic_offset, string_split(msg_value, ',') AS parts
    FROM topic_records WHERE topic = 'student-csv' AND msg_value IS NOT NULL
)
SELECT topic_partition, topic_offset, parts[1] AS stu_id, parts[2] AS name, parts[3]::DOUBLE AS score,
       parts[4]::BIGINT AS ts_s
FROM p WHERE len(parts) = 4 AND parts[1] = 'STU-1500000'
  AND regexp_matches(parts[3], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') AND regexp_matches(parts[4], '^[+-]?[0-9]+$')
