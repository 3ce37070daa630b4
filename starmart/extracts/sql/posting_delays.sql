SELECT transaction_id, (posted_at::DATE - txn_date)::INT AS delay_days,
    txn_date + 90 AS active_until
FROM raw_transactions
