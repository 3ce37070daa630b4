SELECT customer_id, upper(name) AS card_name, lower(name) AS search_name FROM raw_customers
