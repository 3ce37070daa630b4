WITH lines (table_name, kind, columns, violations) AS (
    SELECT 'raw_branches', unnest(['not_null', 'unique']), 'branch_id',
        unnest([count(*) - count(branch_id), count(DISTINCT t) - count(DISTINCT [branch_id])])
    FROM raw_branches t
    UNION ALL
    SELECT 'raw_products', unnest(['not_null', 'unique']), 'product_id',
        unnest([count(*) - count(product_id), count(DISTINCT t) - count(DISTINCT [product_id])])
    FROM raw_products t
    UNION ALL
    SELECT 'raw_customers', unnest(['not_null', 'not_null', 'not_null', 'unique']),
        unnest(['customer_id', 'posted_at', 'record_date', 'customer_id,posted_at']),
        unnest([count(*) - count(customer_id), count(*) - count(posted_at),
            count(*) - count(record_date),
            count(DISTINCT t) - count(DISTINCT row(customer_id, posted_at))])
    FROM raw_customers t
    UNION ALL
    SELECT 'raw_accounts', unnest(['not_null', 'not_null', 'unique']),
        unnest(['account_id', 'posted_at', 'account_id,posted_at']),
        unnest([count(*) - count(account_id), count(*) - count(posted_at),
            count(DISTINCT t) - count(DISTINCT row(account_id, posted_at))])
    FROM raw_accounts t
    UNION ALL
    SELECT 'raw_transactions', unnest(['not_null', 'not_null', 'not_null', 'unique']),
        unnest(['transaction_id', 'txn_date', 'posted_at', 'transaction_id']),
        unnest([count(*) - count(transaction_id), count(*) - count(txn_date),
            count(*) - count(posted_at), count(DISTINCT t) - count(DISTINCT [transaction_id])])
    FROM raw_transactions t
    UNION ALL
    SELECT 'raw_loan_applications', unnest(['not_null', 'not_null', 'not_null', 'unique']),
        unnest(['application_id', 'app_date', 'posted_at', 'application_id']),
        unnest([count(*) - count(application_id), count(*) - count(app_date),
            count(*) - count(posted_at), count(*) - count(DISTINCT [application_id])])
    FROM raw_loan_applications
)
SELECT *, violations = 0 AS passed FROM lines
