-- Distinct orders and lines per order month.
WITH o AS (SELECT DISTINCT *, strftime(order_ts, '%Y-%m') AS order_month FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
lo AS (SELECT o.order_month, count(*) AS n FROM l JOIN o USING (order_id) GROUP BY 1)
SELECT o.order_month, count(*)::BIGINT AS orders, coalesce(any_value(lo.n), 0)::BIGINT AS lines
FROM o LEFT JOIN lo USING (order_month) GROUP BY o.order_month
