-- Rows failing the not-null test on customer_id.
SELECT * FROM daily_order_facts WHERE customer_id IS NULL
