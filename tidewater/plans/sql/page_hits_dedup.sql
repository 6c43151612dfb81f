SELECT min(seq) AS seq, user_name, url, ts_ms FROM page_hits GROUP BY user_name, url, ts_ms
