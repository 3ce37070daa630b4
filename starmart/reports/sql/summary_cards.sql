SELECT sum(amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS total_transactions,
    round((count(*) FILTER (is_fraud_flag) * 1000000 // nullif(count(*), 0)) * 0.0001, 3)
        ::DECIMAL(6, 3) AS fraud_rate_pct,
    (SELECT round((count(*) FILTER (defaulted) * 100000 // nullif(count(*), 0)) * 0.001, 2)
     FROM raw_loan_applications WHERE approved)::DECIMAL(5, 2) AS default_rate_pct
FROM booked
