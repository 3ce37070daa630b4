SELECT table_name, loaded_rows AS row_count FROM ${load_warehouse}
