SELECT customer_id, sum(loan_amount)::DECIMAL(28, 2) AS approved_amount, segment
FROM raw_loan_applications JOIN customers USING (customer_id) WHERE approved GROUP BY ALL
