SELECT transaction_id, if(amount <> 0, amount, NULL) AS moved, amount IS NULL AS amount_missing
FROM raw_transactions
