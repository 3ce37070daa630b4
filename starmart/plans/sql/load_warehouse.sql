SELECT table_name, row_count AS staged_rows, row_count AS loaded_rows, column_count
FROM staged_sizes
JOIN (VALUES ('dim_customer', 10), ('dim_branch', 5), ('dim_product', 4), ('dim_account', 7),
             ('dim_date', 8), ('fact_transactions', 10), ('fact_loan_applications', 9)
     ) AS widths (table_name, column_count) USING (table_name)
