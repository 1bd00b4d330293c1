-- Usage rows within the 30 dates ending at the latest date.
SELECT * FROM usage_daily WHERE event_date >= (SELECT max(event_date) FROM usage_daily) - INTERVAL 29 DAY
