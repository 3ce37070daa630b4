WITH loads (load_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2025-10-01'), (3, TIMESTAMP 'infinity')
), segments AS (
    SELECT load_no, customer_id, segment FROM raw_customers JOIN loads ON posted_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY load_no, customer_id ORDER BY record_date DESC, posted_at DESC) = 1
), entries AS (
    SELECT load_no, txn_date AS day, amount, a.customer_id,
        if(a.account_id IS NULL, 'quarantine_transactions', 'fact_transactions') AS table_name
    FROM raw_transactions t JOIN loads ON t.posted_at < cutoff
    LEFT JOIN accounts a ON a.account_id = t.account_id AND a.posted_at < cutoff
    UNION ALL
    SELECT load_no, app_date, loan_amount, customer_id, 'fact_loan_applications'
    FROM raw_loan_applications JOIN loads ON posted_at < cutoff
)
SELECT load_no, table_name, (year(day) * 100 + month(day))::INT AS year_month, segment,
    count(*) AS row_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM entries LEFT JOIN segments USING (load_no, customer_id)
GROUP BY ALL
