WITH traced AS (
    SELECT kpi, txn_date AS day, amount,
        CASE WHEN a.account_id IS NULL THEN 'unknown_account'
             WHEN kpi = 'kpi_fraud_rate' THEN 'counted'
             WHEN kpi <> 'kpi_monthly_revenue'
                 THEN if(c.customer_id IS NULL, 'unknown_customer', 'counted')
             WHEN b.branch_id IS NULL THEN 'unknown_branch'
             WHEN p.product_id IS NULL THEN 'unknown_product'
             ELSE 'counted' END AS outcome
    FROM (SELECT *, unnest(['kpi_fraud_rate', 'kpi_monthly_revenue', 'kpi_churn_rate',
                            'kpi_avg_txn_by_segment', 'kpi_lifetime_value']) AS kpi
          FROM raw_transactions) t
    LEFT JOIN accounts a ON a.account_id = t.account_id
    LEFT JOIN customers c ON c.customer_id = a.customer_id
    LEFT JOIN branches b ON b.branch_id = t.branch_id
    LEFT JOIN products p ON p.product_id = t.product_id
    UNION ALL
    SELECT 'kpi_loan_default_rate', app_date, loan_amount,
        CASE WHEN approved IS NOT TRUE THEN 'not_approved'
             WHEN b.branch_id IS NULL THEN 'unknown_branch'
             WHEN p.product_id IS NULL THEN 'unknown_product'
             ELSE 'counted' END
    FROM raw_loan_applications l
    LEFT JOIN branches b ON b.branch_id = l.branch_id
    LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT kpi, year(day)::INT AS year, month(day)::INT AS month, outcome, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM traced GROUP BY ALL
