-- Each priced line with its customer as of the latest extract up to the order's date, else the first one.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
c AS (SELECT DISTINCT customer_id, extract_date, state, segment FROM shop_customers),
buyers AS (
  SELECT o.order_id, o.order_ts::DATE AS order_date, o.customer_id,
         coalesce(arg_max(row(c.state, c.segment), c.extract_date) FILTER (c.extract_date <= o.order_ts::DATE),
                  arg_min(row(c.state, c.segment), c.extract_date)) AS who
  FROM o LEFT JOIN c USING (customer_id) GROUP BY ALL)
SELECT order_line_id, order_id, order_date, customer_id, who[1] AS state, who[2] AS segment, l.sku, category, brand,
       quantity, quantity * l.unit_price * (1 - discount_rate) AS net_revenue, quantity * l.unit_cost AS cogs
FROM l JOIN buyers USING (order_id) LEFT JOIN products p ON p.sku = l.sku
