SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INTEGER AS rank, item_id, count(*) AS buy_count
FROM shop_actions WHERE behavior_type = 'buy' GROUP BY item_id
ORDER BY buy_count DESC, item_id LIMIT 10
