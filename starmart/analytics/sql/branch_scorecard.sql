WITH business (branch_id, year, txns, amount, opened, filed, lent) AS (
    SELECT branch_id, year(txn_date), 1, amount, 0, 0, 0 FROM booked
    UNION ALL SELECT branch_id, year(open_date), 0, 0, 1, 0, 0 FROM accounts
    UNION ALL SELECT branch_id, year(app_date), 0, 0, 0, 1, if(approved, loan_amount, 0)
        FROM raw_loan_applications
),
grid AS (
    SELECT branch_id, unnest((SELECT list(DISTINCT year(day)) FROM calendar))::INT AS year
    FROM branches
)
SELECT branch_id, grid.year, coalesce(sum(txns), 0)::BIGINT AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    (total_amount - lag(total_amount) OVER (PARTITION BY branch_id ORDER BY grid.year))
        ::DECIMAL(28, 2) AS amount_change,
    (rank() OVER (PARTITION BY grid.year ORDER BY total_amount DESC))::INT AS revenue_rank,
    coalesce(sum(opened), 0)::BIGINT AS new_accounts,
    coalesce(sum(filed), 0)::BIGINT AS applications,
    coalesce(sum(lent), 0)::DECIMAL(28, 2) AS approved_amount
FROM grid LEFT JOIN business USING (branch_id, year)
GROUP BY branch_id, grid.year
