SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    count(*) FILTER (is_fraud_flag) AS flagged_txns
FROM booked GROUP BY ALL
