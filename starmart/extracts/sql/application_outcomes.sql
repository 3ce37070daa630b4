SELECT application_id,
    CASE
        WHEN approved AND defaulted THEN 'defaulted'
        WHEN approved THEN 'performing'
        WHEN NOT approved THEN 'refused'
        ELSE 'undecided'
    END AS outcome
FROM raw_loan_applications
