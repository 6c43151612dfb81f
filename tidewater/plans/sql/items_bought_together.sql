-- Pairs of items that lie in the same baskets.
WITH b AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions WHERE behavior_type = 'buy'
), n AS (
    SELECT item_id, count(*) AS users FROM b GROUP BY item_id
), p AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS both_users
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL
)
SELECT item_a, item_b, both_users, na.users AS a_users, nb.users AS b_users,
       (both_users * (SELECT count(DISTINCT user_id) FROM b))::DOUBLE / (na.users * nb.users) AS lift
FROM p JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
