-- Exact revenue, cost, refunds and distinct orders per month and category.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
x AS (
  SELECT date_trunc('month', o.order_ts)::DATE AS month, p.category, o.order_id, o.status,
         l.quantity * l.unit_price * (1 - l.discount_rate) AS net,
         l.quantity * l.unit_cost AS cost
  FROM l JOIN o USING (order_id) JOIN products p USING (sku))
SELECT month, category, sum(net)::DECIMAL(38,4) AS net_revenue, sum(cost)::DECIMAL(38,2) AS cogs,
       sum(CASE WHEN status = 'refunded' THEN net ELSE 0 END)::DECIMAL(38,4) AS refunds,
       count(DISTINCT order_id)::BIGINT AS orders
FROM x GROUP BY month, category
