SELECT user_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv_sum,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_sum,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart_sum,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav_sum
FROM shop_actions GROUP BY user_id
