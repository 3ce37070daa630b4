SELECT * FROM accounts ANTI JOIN customers USING (customer_id)
