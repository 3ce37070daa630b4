SELECT 'transaction' AS kind, transaction_id AS event_id, txn_date AS event_date, amount
FROM raw_transactions
UNION ALL
SELECT 'application', application_id, app_date, loan_amount FROM raw_loan_applications
