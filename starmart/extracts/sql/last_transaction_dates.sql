SELECT account_id, max(txn_date) AS last_txn_date FROM raw_transactions GROUP BY account_id
