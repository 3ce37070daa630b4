SELECT product_name, province, count(*) AS total_approved_loans,
    count(*) FILTER (defaulted) AS defaults,
    round((defaults * 100000 // count(*)) * 0.001, 2)::DECIMAL(5, 2) AS default_rate_pct
FROM raw_loan_applications JOIN branches USING (branch_id) JOIN products USING (product_id)
WHERE approved
GROUP BY product_name, province
