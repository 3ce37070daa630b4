SELECT customer_id, segment,
    (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id) AS accounts,
    coalesce(t.txns, 0) AS txn_count, coalesce(t.flagged, 0) AS flagged_txns,
    coalesce(t.net, 0)::DECIMAL(28, 2) AS net_amount, last_txn_date,
    coalesce(l.filed, 0) AS applications, coalesce(l.lent, 0)::DECIMAL(28, 2) AS approved_amount,
    (SELECT max(txn_date) FROM booked) - last_txn_date > 90 AS churned
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS txns, count(*) FILTER (is_fraud_flag) AS flagged,
               sum(amount) AS net, max(txn_date) AS last_txn_date
           FROM booked GROUP BY ALL) t USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS filed, sum(loan_amount) FILTER (approved) AS lent
           FROM raw_loan_applications GROUP BY ALL) l USING (customer_id)
