-- Revenue-fact rows with negative net revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
f AS (
  SELECT o.order_id, p.category, p.brand,
         sum(l.quantity * l.unit_price * (1 - l.discount_rate))::DECIMAL(38,4) AS net_revenue,
         sum(l.quantity * l.unit_cost)::DECIMAL(38,2) AS cogs, sum(l.quantity)::BIGINT AS units
  FROM l JOIN o USING (order_id) JOIN products p USING (sku)
  GROUP BY ALL)
SELECT * FROM f WHERE net_revenue < 0
