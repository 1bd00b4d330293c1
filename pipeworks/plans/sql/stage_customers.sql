-- Typed customer extracts with lower-cased email.
SELECT customer_id::BIGINT AS customer_id, extract_date, lower(email) AS email, first_name, last_name,
       signup_date, state, segment
FROM shop_customers
