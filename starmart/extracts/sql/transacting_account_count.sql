SELECT count(DISTINCT account_id) AS accounts FROM raw_transactions
