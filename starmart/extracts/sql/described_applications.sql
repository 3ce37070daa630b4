SELECT application_id, branch_name, product_name, segment, loan_amount
FROM raw_loan_applications
JOIN branches USING (branch_id)
JOIN products USING (product_id)
JOIN customers USING (customer_id)
