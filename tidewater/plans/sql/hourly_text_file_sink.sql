SELECT strftime(make_timestamp((ts_ms // 3600000) * 3600000 * 1000), '%Y-%m-%d--%H') AS bucket,
       'Event(' || user_name || ',' || coalesce(url, 'null') || ',' || ts_ms || ')' AS line
FROM page_hits
