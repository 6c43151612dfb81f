-- Score messages with the id in the newest valid student message of that name up to their time.
WITH s AS (
    SELECT *, regexp_split_to_array(regexp_replace(msg_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +') AS p
    FROM topic_records WHERE topic = 'score-lines'
), t AS (
    SELECT *, string_split(msg_value, ',') AS p FROM topic_records WHERE topic = 'student-csv'
), n AS (
    SELECT p[2] AS name, arg AS place, p[1] AS stu_id FROM (SELECT *, (msg_ts, topic_partition, topic_offset) AS arg FROM t)
    WHERE len(p) = 4 AND p[1] <> '' AND p[2] <> '' AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(p[4], '[+-]?[0-9]+')
), v AS (
    SELECT topic_partition, topic_offset, msg_ts, p[1] AS student, p[2] AS course, p[3]::INT AS score, p[4]::BIGINT AS ts_s
    FROM s WHERE len(p) = 4 AND regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+')
)
SELECT topic_partition, topic_offset, student, course, score, ts_s, arg_max(stu_id, place) FILTER (place[1] <= msg_ts) AS stu_id
FROM v LEFT JOIN n ON n.name = v.student GROUP BY topic_partition, topic_offset, student, course, score, ts_s, msg_ts
