SELECT product_id,
    round((count(*) FILTER (approved) * 100000 // count(*)) * 0.001, 2)::DECIMAL(5, 2)
        AS approval_rate_pct
FROM raw_loan_applications GROUP BY product_id
