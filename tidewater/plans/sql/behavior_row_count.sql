SELECT count(*) AS row_count FROM shop_actions
