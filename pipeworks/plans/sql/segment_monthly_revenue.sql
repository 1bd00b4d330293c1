-- Net revenue per month and current customer segment (final type-2 dimension).
WITH c AS (SELECT DISTINCT customer_id, extract_date, state, segment FROM shop_customers),
h AS (SELECT *, lag(state || '|' || segment) OVER (PARTITION BY customer_id ORDER BY extract_date) AS prev
      FROM c),
cur AS (SELECT customer_id, arg_max(segment, extract_date) AS segment FROM h
        WHERE prev IS NULL OR prev <> state || '|' || segment GROUP BY customer_id),
o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines WHERE discount_rate IS NOT NULL),
x AS (SELECT date_trunc('month', o.order_ts)::DATE AS month, cur.segment, o.order_id, o.customer_id,
             l.quantity * l.unit_price * (1 - l.discount_rate) AS net
      FROM l JOIN o USING (order_id) LEFT JOIN cur USING (customer_id))
SELECT month, segment, sum(net)::DECIMAL(38,4) AS net_revenue, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM x GROUP BY month, segment
