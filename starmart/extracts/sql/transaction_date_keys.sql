SELECT transaction_id, strftime(txn_date, '%Y%m%d')::INT AS date_id FROM raw_transactions
