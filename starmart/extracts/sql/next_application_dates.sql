SELECT customer_id, app_date, application_id,
    lead(app_date) OVER (PARTITION BY customer_id ORDER BY app_date, application_id)
        AS next_app_date
FROM raw_loan_applications WHERE customer_id IS NOT NULL
