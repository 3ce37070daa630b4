SELECT account_id, txn_date AS value_date, transaction_id, amount FROM raw_transactions
