WITH checks (check_no, check_name, table_name, observed) AS (VALUES
    (1, 'dedup_exact_rows', 'customers',
        (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM versions)),
    (2, 'null_city_handling', 'customers',
        (SELECT count(*) FROM versions WHERE coalesce(city, '') = '')),
    (3, 'scd2_build', 'dim_customer', (SELECT count(*) FROM versions)),
    (4, 'scd2_one_current_per_customer', 'dim_customer', (SELECT count(*) FROM customers)),
    (5, 'fk_integrity_account_customer', 'dim_account',
        (SELECT count(*) FROM accounts ANTI JOIN customers USING (customer_id))),
    (6, 'dim_date_build', 'dim_date', (SELECT count(*) FROM calendar)),
    (7, 'fk_integrity_txn_account', 'fact_transactions', (SELECT count(*) FROM orphans)),
    (8, 'row_count_reconciliation', 'fact_transactions', (SELECT count(*) FROM raw_transactions)),
    (9, 'fact_transactions_build', 'fact_transactions', (SELECT count(*) FROM booked)),
    (10, 'fk_integrity_loan_customer', 'fact_loan_applications',
        (SELECT count(*) FROM raw_loan_applications ANTI JOIN customers USING (customer_id))),
    (11, 'fact_loans_build', 'fact_loan_applications', (SELECT count(*) FROM raw_loan_applications))
),
figures AS (SELECT *, (SELECT list(observed ORDER BY check_no) FROM checks) AS n FROM checks)
SELECT check_no, check_name, table_name, check_no NOT IN (5, 10) OR observed = 0 AS passed,
    observed,
    CASE check_no
        WHEN 1 THEN format('Removed {} re-sent rows and kept {}', n[1], n[3])
        WHEN 2 THEN format('Kept {} rows without a city as Unknown', n[2])
        WHEN 3 THEN format('{} customers have {} versions', n[4], n[3])
        WHEN 4 THEN format('{} customers have {} current versions', n[4], n[4])
        WHEN 5 THEN format('{} of {} accounts have no known customer', n[5],
            (SELECT count(*) FROM accounts))
        WHEN 6 THEN concat('The calendar has ', n[6], ' days',
            (SELECT ', ' || min(day) || ' to ' || max(day) FROM calendar))
        WHEN 7 THEN format('Quarantined {} transactions ({}%) for their account', n[7],
            round((n[7] * 1000000 // greatest(n[8], 1)) * 0.0001, 3)::VARCHAR)
        WHEN 8 THEN format('{} clean and {} quarantined of {} raw rows', n[9], n[7], n[8])
        WHEN 10 THEN format('{} of {} loans have no known customer', n[10], n[11])
        ELSE format('The fact has {} rows', observed)
    END AS detail
FROM figures
