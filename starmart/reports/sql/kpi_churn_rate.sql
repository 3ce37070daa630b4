WITH idle AS (
    SELECT (SELECT max(txn_date) FROM booked) - max(txn_date) AS days
    FROM booked WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT round((count(*) FILTER (days > 90) * 100000 // nullif(count(*), 0)) * 0.001, 2)
    ::DECIMAL(5, 2) AS churn_rate_pct
FROM idle
