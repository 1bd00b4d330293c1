-- Five highest-revenue categories per month from distinct orders and lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
x AS (
  SELECT date_trunc('month', o.order_ts)::DATE AS month, p.category, o.order_id, o.status,
         l.quantity * l.unit_price * (1 - l.discount_rate) AS net,
         l.quantity * l.unit_cost AS cost
  FROM l JOIN o USING (order_id) JOIN products p USING (sku)),
g AS (
  SELECT month, category, sum(net) AS net_revenue, sum(cost) AS cogs,
         sum(CASE WHEN status = 'refunded' THEN net ELSE 0 END) AS refunds,
         count(DISTINCT order_id) AS orders
  FROM x GROUP BY month, category),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_revenue DESC, category) AS rk FROM g)
SELECT month, rk::INTEGER AS category_rank, category,
       round(net_revenue, 2)::DECIMAL(38,2) AS net_revenue, round(cogs, 2)::DECIMAL(38,2) AS cogs,
       round(net_revenue - cogs, 2)::DECIMAL(38,2) AS gross_margin,
       round(refunds, 2)::DECIMAL(38,2) AS refunds,
       round(CASE WHEN net_revenue + refunds = 0 THEN NULL
                  ELSE refunds::DOUBLE / (net_revenue + refunds)::DOUBLE END, 4) AS refund_rate,
       orders::BIGINT AS orders
FROM r WHERE rk <= 5
