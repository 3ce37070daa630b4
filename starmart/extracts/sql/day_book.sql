SELECT txn_date, amount, transaction_id, account_id FROM raw_transactions
ORDER BY txn_date, amount DESC NULLS LAST, transaction_id
