WITH placed AS (
    SELECT txn_date - unnest(range(7))::INT AS window_start, channel, is_fraud_flag
    FROM (SELECT DISTINCT * FROM raw_transactions WHERE posted_at::DATE - txn_date <= 30)
)
SELECT window_start, channel, count(*) AS total_txns,
    count(*) FILTER (is_fraud_flag) AS flagged_txns,
    round((flagged_txns * 1000000 // count(*)) * 0.0001, 3)::DECIMAL(6, 3) AS fraud_rate_pct
FROM placed GROUP BY window_start, channel
