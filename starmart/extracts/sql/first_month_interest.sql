SELECT application_id,
    round(((loan_amount::DECIMAL(28, 2) * interest_rate * 10000)::HUGEINT // 12000)::DECIMAL(30, 0)
        * 0.001, 2)::DECIMAL(18, 2) AS interest
FROM raw_loan_applications
