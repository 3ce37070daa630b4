SELECT 'raw' AS layer, table_name, row_count FROM raw_sizes
UNION ALL
SELECT 'staging', table_name, row_count FROM staged_sizes
