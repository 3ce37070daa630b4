WITH early AS (
    SELECT DISTINCT transaction_id, t.account_id, customer_id,
        epoch_us(a.posted_at) - epoch_us(t.posted_at) AS wait,
        a.posted_at <= t.posted_at + INTERVAL 168 HOUR AS in_time
    FROM raw_transactions t LEFT JOIN accounts a ON a.account_id = t.account_id
    WHERE (a.posted_at <= t.posted_at) IS NOT TRUE
)
SELECT transaction_id, account_id, if(in_time, 'matched', 'expired') AS outcome,
    if(in_time, customer_id, NULL) AS customer_id,
    if(in_time, wait // 1000000, NULL) AS wait_seconds
FROM early
