SELECT application_id, customer_sk, branch_sk, product_sk,
    strftime(app_date, '%Y%m%d')::INT AS date_id, loan_amount, approved, defaulted, interest_rate
FROM raw_loan_applications
LEFT JOIN customers USING (customer_id)
LEFT JOIN branch_keys USING (branch_id)
LEFT JOIN product_keys USING (product_id)
