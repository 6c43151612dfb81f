SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS rank, user_id, count(*) AS total,
       'user ' || user_id || ' buy and cart total ' || count(*) AS message
FROM shop_actions WHERE behavior_type IN ('buy', 'cart') GROUP BY user_id
ORDER BY total DESC, user_id LIMIT 10
