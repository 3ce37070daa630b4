WITH profiles (table_name, column_name, figures) AS (
    SELECT 'raw_branches' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_branches) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_customers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_accounts' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_transactions' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_loan_applications' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*)::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
            min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
        FROM raw_loan_applications) ON COLUMNS(*))
)
SELECT table_name, column_name, figures[1]::BIGINT AS row_count,
    row_count - figures[2]::BIGINT AS null_count, figures[3]::BIGINT AS distinct_count,
    figures[4] AS min_value, figures[5] AS max_value
FROM profiles WHERE column_name <> 'posted_at'
