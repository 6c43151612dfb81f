WITH l AS (
    SELECT CASE WHEN msg_value = '' THEN [''] WHEN rtrim(msg_value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(msg_value, ' '), ' ') END AS words
    FROM topic_records WHERE topic = 'score-lines' AND msg_value IS NOT NULL
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(words) AS w FROM l) GROUP BY w
