SELECT (DATE '1970-01-01' + (ts // 86400)::INTEGER) AS day, count(*) AS actions,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buyers
FROM shop_actions GROUP BY ts // 86400
