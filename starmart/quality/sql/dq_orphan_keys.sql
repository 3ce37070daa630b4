WITH uses (table_name, column_name, id, posted_at) AS (
    SELECT 'raw_accounts', unnest(['customer_id', 'branch_id']),
        unnest([customer_id, branch_id]), posted_at FROM raw_accounts
    UNION ALL
    SELECT 'raw_transactions', unnest(['account_id', 'branch_id', 'product_id']),
        unnest([account_id, branch_id, product_id]), posted_at FROM raw_transactions
    UNION ALL
    SELECT 'raw_loan_applications', unnest(['customer_id', 'branch_id', 'product_id']),
        unnest([customer_id, branch_id, product_id]), posted_at FROM raw_loan_applications
),
masters (column_name, id) AS (
    SELECT 'account_id', account_id FROM raw_accounts
    UNION SELECT 'customer_id', customer_id FROM raw_customers
    UNION SELECT 'branch_id', branch_id FROM raw_branches
    UNION SELECT 'product_id', product_id FROM raw_products
),
missing AS (
    SELECT table_name, column_name, id AS orphan_id, count(*) AS row_count,
        min(posted_at::DATE) AS first_posted, max(posted_at::DATE) AS last_posted
    FROM uses ANTI JOIN masters USING (column_name, id)
    GROUP BY ALL
)
SELECT o.*, min(m.id) AS suggested_id
FROM missing o
LEFT JOIN masters m
    ON m.column_name = o.column_name AND upper(trim(m.id, ' ')) = upper(trim(o.orphan_id, ' '))
GROUP BY ALL
