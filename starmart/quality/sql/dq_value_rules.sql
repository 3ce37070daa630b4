WITH tested (rule_name, holds) AS (
    SELECT 'segment', segment IN ('retail', 'premium', 'business') FROM raw_customers
    UNION ALL SELECT 'account_type', account_type IN ('chequing', 'savings', 'credit')
        FROM raw_accounts
    UNION ALL SELECT 'status', status IN ('active', 'closed', 'dormant') FROM raw_accounts
    UNION ALL SELECT 'product_category', product_category IN ('deposit', 'card', 'loan')
        FROM raw_products
    UNION ALL SELECT 'transaction_type',
        transaction_type IN ('deposit', 'withdrawal', 'transfer', 'payment') FROM raw_transactions
    UNION ALL SELECT 'channel', channel IN ('branch', 'atm', 'online', 'mobile')
        FROM raw_transactions
    UNION ALL SELECT 'default_needs_approval', approved IS TRUE
        FROM raw_loan_applications WHERE defaulted
    UNION ALL SELECT 'txn_after_opening', txn_date >= open_date
        FROM raw_transactions JOIN accounts USING (account_id)
    UNION ALL SELECT unnest(['segment', 'account_type', 'status', 'product_category',
        'transaction_type', 'channel', 'default_needs_approval', 'txn_after_opening']), NULL
)
SELECT rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows,
    count(*) FILTER (NOT holds) = 0 AS passed
FROM tested GROUP BY rule_name
