WITH facts (fact_name, customer_id) AS (
    SELECT 'fact_transactions', customer_id FROM booked
    UNION ALL SELECT 'fact_loan_applications', customer_id FROM raw_loan_applications
),
earlier AS (
    SELECT * FROM versions WHERE posted_at < TIMESTAMP '2025-10-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY customer_id)
)
SELECT fact_name, customer_id, o.record_date AS old_effective_date,
    n.record_date AS new_effective_date, count(*) AS updated_rows
FROM facts JOIN customers n USING (customer_id) LEFT JOIN earlier o USING (customer_id)
WHERE o.customer_sk IS DISTINCT FROM n.customer_sk
GROUP BY ALL
