SELECT category_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE behavior_type = 'buy') AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior_type = 'pv') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(*) FILTER (WHERE behavior_type = 'pv') END AS buy_per_pv
FROM shop_actions GROUP BY category_id
