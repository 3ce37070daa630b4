SELECT * FROM raw_sizes
