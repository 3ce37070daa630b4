SELECT customer_id, record_date, coalesce(nullif(city, ''), 'Unknown') AS city, province
FROM raw_customers
