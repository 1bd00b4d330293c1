-- Order ids on more than one row.
SELECT order_id, count(*)::BIGINT AS n_rows FROM daily_order_facts
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
