-- Every cell of every table as text, counted by value; NaN is missing and -0.0 equals 0.0.
WITH cells AS (
  SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'shop_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'order_lines' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'device_readings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM device_readings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'change_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM change_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'daily_order_facts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_order_facts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'usage_daily' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM usage_daily) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'card_payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM card_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'kb_docs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM kb_docs) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'kb_docs_refresh' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM kb_docs_refresh) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'search_requests' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM search_requests) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
n AS (
  SELECT table_name, column_name, nullif(CASE value WHEN '-0.0' THEN '0.0' ELSE value END, 'nan') AS v, count(*) AS n
  FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n) AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0) AS null_rows,
       count(v) AS distinct_values, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows
FROM n GROUP BY table_name, column_name
