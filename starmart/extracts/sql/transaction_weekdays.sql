SELECT transaction_id, dayname(txn_date) AS day_of_week, isodow(txn_date) >= 6 AS is_weekend
FROM raw_transactions
