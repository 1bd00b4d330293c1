-- Monthly KPIs from distinct orders and lines; ratios from exact sums.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
x AS (
  SELECT date_trunc('month', o.order_ts)::DATE AS month, o.order_id, o.customer_id, o.status,
         l.quantity * l.unit_price * (1 - l.discount_rate) AS net,
         l.quantity * l.unit_cost AS cost
  FROM l JOIN o USING (order_id)),
g AS (
  SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
         sum(net) AS net_revenue, sum(cost) AS cogs,
         sum(CASE WHEN status = 'refunded' THEN net ELSE 0 END) AS refunds
  FROM x GROUP BY month)
SELECT month, orders::BIGINT AS orders, active_customers::BIGINT AS active_customers,
       round(net_revenue, 2)::DECIMAL(38,2) AS net_revenue, round(cogs, 2)::DECIMAL(38,2) AS cogs,
       round(net_revenue - cogs, 2)::DECIMAL(38,2) AS gross_margin,
       round(CASE WHEN net_revenue = 0 THEN NULL
                  ELSE (net_revenue - cogs)::DOUBLE / net_revenue::DOUBLE END, 4) AS gross_margin_pct,
       round(refunds, 2)::DECIMAL(38,2) AS refunds,
       round(CASE WHEN net_revenue + refunds = 0 THEN NULL
                  ELSE refunds::DOUBLE / (net_revenue + refunds)::DOUBLE END, 4) AS refund_rate,
       round(net_revenue::DOUBLE / orders, 2) AS aov
FROM g
