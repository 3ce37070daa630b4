WITH facts (fact_name, branch_id, day, amount) AS (
    SELECT 'fact_transactions', branch_id, txn_date, amount FROM booked
    UNION ALL
    SELECT 'fact_loan_applications', branch_id, app_date, loan_amount FROM raw_loan_applications
)
SELECT fact_name, strftime(day, '%Y%m')::INT AS year_month, branch_sk, count(*) AS row_count,
    min(strftime(day, '%Y%m%d')::INT) AS first_date_id,
    max(strftime(day, '%Y%m%d')::INT) AS last_date_id,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM facts LEFT JOIN branch_keys USING (branch_id)
GROUP BY ALL
