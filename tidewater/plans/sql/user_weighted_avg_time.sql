-- Integer mean of click times per user, truncating toward zero.
SELECT user_name, (sum(ts_ms::HUGEINT) // count(*))::BIGINT AS avg_ts FROM page_hits GROUP BY user_name
