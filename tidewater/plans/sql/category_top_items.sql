WITH c AS (
    SELECT category_id, item_id, count(*) AS buy_count FROM shop_actions
    WHERE behavior_type = 'buy' GROUP BY category_id, item_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY buy_count DESC, item_id)::INTEGER AS rank FROM c
)
SELECT category_id, rank, item_id, buy_count FROM r WHERE rank <= 3
