WITH gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
    FROM booked WHERE customer_id IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY txn_date) AS spell
    FROM gaps
)
SELECT customer_id, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
FROM spells GROUP BY customer_id, spell
