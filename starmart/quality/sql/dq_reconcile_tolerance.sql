SELECT source_name, r.row_count AS raw_rows, s.row_count AS staged_rows,
    raw_rows - staged_rows AS difference, raw_rows // 100 AS allowed,
    abs(difference) <= allowed AS passed
FROM (VALUES ('raw_branches', 'dim_branch'), ('raw_products', 'dim_product'),
             ('raw_customers', 'dim_customer'), ('raw_accounts', 'dim_account'),
             ('raw_transactions', 'fact_transactions'),
             ('raw_loan_applications', 'fact_loan_applications')
     ) AS lineage (source_name, staged_name)
JOIN raw_sizes r ON r.table_name = source_name
JOIN staged_sizes s ON s.table_name = staged_name
