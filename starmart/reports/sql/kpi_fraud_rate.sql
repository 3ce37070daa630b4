SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month, count(*) AS total_txns,
    count(*) FILTER (is_fraud_flag) AS flagged_txns,
    round((flagged_txns * 1000000 // count(*)) * 0.0001, 3)::DECIMAL(6, 3) AS fraud_rate_pct
FROM booked GROUP BY 1, 2
