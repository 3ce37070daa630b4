SELECT transaction_id, account_sk, customer_sk
FROM raw_transactions
LEFT JOIN account_keys USING (account_id)
LEFT JOIN customers USING (customer_id)
