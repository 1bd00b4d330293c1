-- References between the retail tables and how many have no target.
WITH refs AS (
  SELECT 'order_lines.order_id' AS reference, order_id::VARCHAR AS v, order_id IN (SELECT order_id FROM shop_orders) AS ok FROM order_lines
  UNION ALL SELECT 'order_lines.sku', sku, sku IN (SELECT sku FROM products) FROM order_lines
  UNION ALL SELECT 'shop_orders.customer_id', customer_id::VARCHAR, customer_id IN (SELECT customer_id FROM shop_customers) FROM shop_orders
  UNION ALL SELECT 'daily_order_facts.customer_id', customer_id::VARCHAR, customer_id IN (SELECT customer_id FROM shop_customers) FROM daily_order_facts)
SELECT reference, count(*) FILTER (v IS NULL) AS null_rows, count(v) AS checked_rows,
       count(v) FILTER (NOT ok) AS missing_rows, count(DISTINCT v) FILTER (NOT ok) AS missing_keys,
       count(v) FILTER (NOT ok) / nullif(count(v), 0) AS missing_rate, count(v) FILTER (NOT ok) = 0 AS passed
FROM refs GROUP BY reference
