-- Rows per behaviour type, largest first, ties by type with null last.
SELECT row_number() OVER (ORDER BY count(*) DESC, behavior_type ASC NULLS LAST)::INTEGER AS rank,
       behavior_type, count(*) AS cnt
FROM shop_actions GROUP BY behavior_type
