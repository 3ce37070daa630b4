WITH keyed (table_name, key_value, content) AS (
    SELECT 'raw_branches', branch_id, [branch_name, city, province] FROM raw_branches
    UNION ALL
    SELECT 'raw_products', product_id, [product_name, product_category] FROM raw_products
    UNION ALL
    SELECT 'raw_customers', customer_id || '|' || record_date,
        [name, dob::VARCHAR, segment, city, province, signup_date::VARCHAR] FROM raw_customers
    UNION ALL
    SELECT 'raw_accounts', account_id,
        [customer_id, branch_id, account_type, open_date::VARCHAR, status] FROM raw_accounts
    UNION ALL
    SELECT 'raw_transactions', transaction_id,
        [account_id, branch_id, product_id, txn_date::VARCHAR, amount::VARCHAR, transaction_type,
         channel, is_fraud_flag::VARCHAR] FROM raw_transactions
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variants,
    count(DISTINCT content) > 1 AS conflicting
FROM keyed GROUP BY table_name, key_value HAVING count(*) > 1
