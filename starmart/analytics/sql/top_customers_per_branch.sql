WITH totals AS (
    SELECT branch_id, year(txn_date)::INT AS year, customer_id, count(*) AS txn_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
    FROM booked SEMI JOIN branches USING (branch_id) WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT branch_id, year,
    (row_number() OVER (PARTITION BY branch_id, year ORDER BY net_amount DESC, customer_id))::INT
        AS place,
    customer_id, txn_count, net_amount
FROM totals QUALIFY place <= 10
