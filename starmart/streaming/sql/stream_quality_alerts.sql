SELECT t.posted_at::DATE AS posting_day, count(*) AS received,
    count(*) - count(DISTINCT transaction_id) AS repeats,
    count(*) - count(a.account_id) AS orphans,
    count(*) FILTER (txn_date < t.posted_at::DATE) AS late_rows,
    count(*) - count(amount) AS missing_amounts,
    (count(*) - count(a.account_id)) * 100 > count(*) AS alert
FROM raw_transactions t LEFT JOIN accounts a ON a.account_id = t.account_id
GROUP BY 1
