-- JVM String.hashCode over UTF-16 units (names here are ASCII, one unit per character).
SELECT seq, user_name,
       (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)::INTEGER AS name_hash
FROM (
    SELECT seq, user_name,
           list_reduce(list_prepend(0::BIGINT, list_transform(str_split(user_name, ''), lambda c: unicode(c)::BIGINT)),
                       lambda acc, u: (acc * 31 + u) % 4294967296) AS h
    FROM page_hits
)
