SELECT d.account_id, d.txn_date, count(*) FILTER (is_fraud_flag) AS flagged_txns,
    coalesce(sum(abs(amount)) FILTER (is_fraud_flag), 0)::DECIMAL(28, 2) AS flagged_amount,
    count(*) AS total_txns
FROM (SELECT DISTINCT account_id, txn_date FROM booked WHERE is_fraud_flag) d
JOIN (SELECT DISTINCT * FROM booked) t
    ON t.account_id = d.account_id AND t.txn_date BETWEEN d.txn_date - 6 AND d.txn_date
GROUP BY d.account_id, d.txn_date HAVING flagged_txns >= 3
