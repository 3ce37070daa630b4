SELECT * FROM raw_loan_applications WHERE approved
