WITH totals AS (
    SELECT customer_id, segment, sum(amount) AS total
    FROM booked WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT segment,
    round(((sum(total) * 1000)::HUGEINT // nullif(count(total), 0))::DECIMAL(30, 0) * 0.001, 2)
        ::DECIMAL(28, 2) AS avg_customer_lifetime_value
FROM totals GROUP BY segment
