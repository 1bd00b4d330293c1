-- Distinct orders with their month, number of distinct lines and exact gross amount.
WITH l AS (
  SELECT order_id, count(*) AS lines, sum(quantity * unit_price::DECIMAL(28,2)) AS gross_amount
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
)
SELECT o.*, strftime(o.order_ts, '%Y-%m') AS source_month, coalesce(l.lines, 0)::BIGINT AS lines,
       coalesce(l.gross_amount, 0)::DECIMAL(38,2) AS gross_amount
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN l USING (order_id)
