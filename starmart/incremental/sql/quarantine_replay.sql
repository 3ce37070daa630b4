SELECT DISTINCT transaction_id, t.account_id, txn_date, amount,
    1 + (t.posted_at >= '2025-07-01')::INT + (t.posted_at >= '2025-10-01')::INT AS quarantined_load,
    1 + (a.posted_at >= '2025-07-01')::INT + (a.posted_at >= '2025-10-01')::INT AS released_load
FROM raw_transactions t LEFT JOIN accounts a ON a.account_id = t.account_id
WHERE released_load IS NULL OR released_load > quarantined_load
