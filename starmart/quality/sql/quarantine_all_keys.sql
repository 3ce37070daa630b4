WITH judged (fact_name, record_id, failed_keys) AS (
    SELECT 'fact_transactions', transaction_id, concat_ws(',',
        if(a.account_id IS NULL, 'account', NULL),
        if(b.branch_id IS NULL, 'branch', NULL),
        if(a.account_id IS NOT NULL AND c.customer_id IS NULL, 'customer', NULL),
        if(p.product_id IS NULL, 'product', NULL))
    FROM raw_transactions t
    LEFT JOIN accounts a ON a.account_id = t.account_id
    LEFT JOIN customers c ON c.customer_id = a.customer_id
    LEFT JOIN branches b ON b.branch_id = t.branch_id
    LEFT JOIN products p ON p.product_id = t.product_id
    UNION ALL
    SELECT 'fact_loan_applications', application_id, concat_ws(',',
        if(b.branch_id IS NULL, 'branch', NULL),
        if(c.customer_id IS NULL, 'customer', NULL),
        if(p.product_id IS NULL, 'product', NULL))
    FROM raw_loan_applications l
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN branches b ON b.branch_id = l.branch_id
    LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT fact_name, record_id, failed_keys, count(*) AS copies
FROM judged WHERE failed_keys <> '' GROUP BY ALL
