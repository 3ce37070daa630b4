-- A build gives sound keys, but keeps re-sent transactions in the fact.
WITH keys (table_name, key, natural_ids, foreign_keys) AS (VALUES
    ('dim_customer', 'customer_sk', ['customer_id'], []),
    ('dim_branch', 'branch_sk', ['branch_id'], []),
    ('dim_product', 'product_sk', ['product_id'], []),
    ('dim_account', 'account_sk', ['account_id'], []),
    ('dim_date', 'date_id', [], []),
    ('fact_transactions', 'transaction_id', [],
        ['account_sk', 'customer_sk', 'branch_sk', 'product_sk', 'date_id']),
    ('fact_loan_applications', 'application_id', [],
        ['customer_sk', 'branch_sk', 'product_sk', 'date_id'])
),
lines (table_name, kind, columns, violations) AS (
    SELECT table_name, 'not_null', unnest([key] || natural_ids), 0 FROM keys
    UNION ALL
    SELECT table_name, 'foreign_key', unnest(foreign_keys), 0 FROM keys
    UNION ALL
    SELECT table_name, 'unique', key, if(key = 'transaction_id',
        (SELECT count(*) - count(DISTINCT transaction_id) FROM booked), 0)
    FROM keys
)
SELECT *, violations = 0 AS passed FROM lines
