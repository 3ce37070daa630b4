SELECT transaction_id, account_sk, customer_sk, branch_sk, product_sk,
    strftime(txn_date, '%Y%m%d')::INT AS date_id, amount, transaction_type, channel, is_fraud_flag
FROM booked
LEFT JOIN branch_keys USING (branch_id)
LEFT JOIN product_keys USING (product_id)
JOIN account_keys USING (account_id)
