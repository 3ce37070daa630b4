WITH owned AS (SELECT t.*, a.customer_id FROM raw_transactions t JOIN accounts a USING (account_id))
SELECT application_id, count(transaction_id) AS txn_count,
    count(*) FILTER (is_fraud_flag) AS flagged_txns,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS inflow,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS outflow,
    (SELECT count(*) FROM raw_loan_applications e
     WHERE e.customer_id = l.customer_id AND e.app_date < l.app_date) AS prior_applications
FROM raw_loan_applications l
LEFT JOIN owned t
    ON t.customer_id = l.customer_id AND txn_date BETWEEN app_date - 90 AND app_date - 1
GROUP BY application_id, l.customer_id, l.app_date
