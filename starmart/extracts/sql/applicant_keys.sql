SELECT application_id, customer_id, customer_sk
FROM raw_loan_applications LEFT JOIN customers USING (customer_id)
