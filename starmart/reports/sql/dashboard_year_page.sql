WITH txns AS (SELECT * FROM booked WHERE year(txn_date) = 2025),
loans AS (SELECT * FROM raw_loan_applications WHERE approved AND year(app_date) = 2025),
figures (visual, label, figure) AS (
    SELECT 'card', 'total_revenue', sum(amount)::DECIMAL(29, 3) FROM txns
    UNION ALL SELECT 'card', 'total_transactions', count(*) FROM txns
    UNION ALL SELECT 'card', 'fraud_rate_pct',
        round((count(*) FILTER (is_fraud_flag) * 1000000 // nullif(count(*), 0)) * 0.0001, 3)
        FROM txns
    UNION ALL SELECT 'card', 'default_rate_pct',
        round((count(*) FILTER (defaulted) * 100000 // nullif(count(*), 0)) * 0.001, 2) FROM loans
    UNION ALL SELECT 'revenue_by_branch', branch_name, sum(amount)::DECIMAL(29, 3)
        FROM txns JOIN branches USING (branch_id) GROUP BY branch_name
    UNION ALL SELECT 'fraud_by_month', strftime(txn_date, '%m'), count(*) FILTER (is_fraud_flag)
        FROM txns GROUP BY 2
    UNION ALL SELECT 'defaults_by_product', product_name, count(*) FILTER (defaulted)
        FROM loans JOIN products USING (product_id) GROUP BY product_name
)
SELECT visual, label, figure::DECIMAL(29, 3) AS figure FROM figures
