SELECT segment, count(*) AS txn_count,
    round(((sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::DECIMAL(30, 0) * 0.001, 2)
        ::DECIMAL(18, 2) AS avg_txn_value
FROM booked WHERE customer_id IS NOT NULL GROUP BY segment
