SELECT * FROM raw_customers WHERE segment = 'premium' AND record_date < DATE '2025-01-01'
