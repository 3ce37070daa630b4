WITH loans AS (
    SELECT *, if(approved, loan_amount, NULL) AS lent,
        if(approved AND loan_amount > 0 AND interest_rate IS NOT NULL, loan_amount, NULL) AS weight
    FROM raw_loan_applications SEMI JOIN products USING (product_id)
)
SELECT product_id, year(app_date)::INT AS year, quarter(app_date)::INT AS quarter,
    count(*) AS applications, count(*) FILTER (approved) AS approved_loans,
    count(*) FILTER (approved AND defaulted) AS defaults,
    coalesce(sum(lent), 0)::DECIMAL(28, 2) AS approved_amount,
    coalesce(sum(lent) FILTER (defaulted), 0)::DECIMAL(28, 2) AS defaulted_amount,
    list(lent ORDER BY lent NULLS LAST)[(count(lent) + 1) // 2] AS median_amount,
    sum(weight::DECIMAL(28, 2) * interest_rate) / sum(weight) AS weighted_rate
FROM loans GROUP BY 1, 2, 3
