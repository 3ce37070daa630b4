-- The shared business rules, as common table expressions that every statement may use.
-- To give exact ratios, statements divide whole numbers down to one place more than is wanted.
WITH
branches AS (SELECT DISTINCT * FROM raw_branches),
products AS (SELECT DISTINCT * FROM raw_products),
accounts AS (
    SELECT * FROM raw_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY posted_at) = 1
),
versions AS (
    SELECT *,
        row_number() OVER (ORDER BY customer_id, record_date, posted_at) AS customer_sk,
        (row_number() OVER history)::INT AS version_no,
        lead(record_date) OVER history AS expiry_date,
        lead(record_date) OVER history IS NULL AS is_current,
        coalesce(nullif(city, ''), 'Unknown') AS filled_city,
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS tidy_name
    FROM (SELECT DISTINCT * FROM raw_customers)
    WINDOW history AS (PARTITION BY customer_id ORDER BY record_date, posted_at)
),
customers AS (SELECT * FROM versions WHERE is_current),
booked AS (
    SELECT t.*, c.customer_id, c.customer_sk, c.segment
    FROM raw_transactions t
    JOIN accounts a USING (account_id)
    LEFT JOIN customers c ON c.customer_id = a.customer_id
),
orphans AS (SELECT * FROM raw_transactions ANTI JOIN raw_accounts USING (account_id)),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT txn_date AS day FROM raw_transactions
          UNION ALL SELECT app_date FROM raw_loan_applications)
),
branch_keys AS (SELECT row_number() OVER (ORDER BY branch_id) AS branch_sk, * FROM branches),
product_keys AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM products),
account_keys AS (
    SELECT row_number() OVER (ORDER BY posted_at, account_id) AS account_sk, * FROM accounts
),
raw_sizes (table_name, row_count) AS (
    SELECT 'raw_branches', count(*) FROM raw_branches
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_accounts', count(*) FROM raw_accounts
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
    UNION ALL SELECT 'raw_loan_applications', count(*) FROM raw_loan_applications
),
staged_sizes (table_name, row_count, total_amount) AS (
    SELECT 'dim_customer', count(*), NULL FROM versions
    UNION ALL SELECT 'dim_branch', count(*), NULL FROM branches
    UNION ALL SELECT 'dim_product', count(*), NULL FROM products
    UNION ALL SELECT 'dim_account', count(*), NULL FROM accounts
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar
    UNION ALL SELECT 'fact_transactions', count(*), sum(amount) FROM booked
    UNION ALL SELECT 'fact_loan_applications', count(*), sum(loan_amount) FROM raw_loan_applications
    UNION ALL SELECT 'quarantine_transactions', count(*), sum(amount) FROM orphans
    UNION ALL SELECT 'data_quality_log', 11, NULL
),
match_names AS (
    SELECT customer_id, dob, regexp_replace(lower(name), '\P{L}', '', 'g') AS name FROM customers
),
duplicates AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, dob,
        (a.name <> b.name)::INT AS edits
    FROM match_names a JOIN match_names b USING (dob)
    WHERE a.customer_id <> b.customer_id AND a.name <> '' AND b.name <> ''
        AND list_bool_or(list_transform(generate_series(0, length(a.name)), lambda same:
            left(a.name, same) = left(b.name, same) AND (
                substr(a.name, same + 2) IN (substr(b.name, same + 1), substr(b.name, same + 2))
                OR substr(a.name, same + 1) = substr(b.name, same + 2))))
)
