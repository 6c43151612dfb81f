SELECT user_name, count(url) AS url_count FROM page_hits GROUP BY user_name
