SELECT table_name, row_count, total_amount::DECIMAL(28, 2) AS total_amount FROM staged_sizes
