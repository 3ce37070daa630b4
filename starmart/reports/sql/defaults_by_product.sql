SELECT product_name, count(*) FILTER (defaulted) AS defaults
FROM raw_loan_applications JOIN products USING (product_id) WHERE approved GROUP BY product_name
