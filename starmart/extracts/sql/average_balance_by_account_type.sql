SELECT account_type,
    round(((sum(balance) * 1000)::HUGEINT // nullif(count(balance), 0))::DECIMAL(30, 0) * 0.001, 2)
        ::DECIMAL(28, 2) AS avg_balance
FROM (SELECT account_id, sum(amount) AS balance FROM booked GROUP BY account_id)
JOIN accounts USING (account_id)
GROUP BY account_type
