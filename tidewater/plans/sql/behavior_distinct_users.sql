SELECT count(DISTINCT user_id) AS user_count FROM shop_actions
