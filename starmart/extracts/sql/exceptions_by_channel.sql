SELECT channel, count(*) FILTER (is_fraud_flag) AS flagged_txns,
    count(*) - count(amount) AS missing_amounts
FROM raw_transactions GROUP BY channel
