WITH months AS (
    SELECT account_id, unnest(generate_series(
        date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM booked GROUP BY account_id
),
flows AS (
    SELECT m.account_id, month_start, count(transaction_id) AS txn_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
    FROM months m
    LEFT JOIN booked t
        ON t.account_id = m.account_id AND date_trunc('month', txn_date) = month_start
    GROUP BY ALL
)
SELECT *, (sum(net_amount) OVER (PARTITION BY account_id ORDER BY month_start))::DECIMAL(28, 2)
    AS closing_balance
FROM flows
