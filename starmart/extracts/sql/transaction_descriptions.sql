SELECT transaction_id,
    concat_ws(' ', strftime(txn_date, '%m/%Y'), transaction_type, channel, amount) AS description
FROM raw_transactions
