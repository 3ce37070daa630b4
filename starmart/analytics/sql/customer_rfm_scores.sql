WITH measures AS (
    SELECT customer_id, ((SELECT max(txn_date) FROM booked) - max(txn_date))::INT AS idle_days,
        count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
    FROM booked WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT AS value_score
FROM measures
