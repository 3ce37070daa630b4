SELECT channel, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
    lag(count(*)) OVER (PARTITION BY channel ORDER BY month_start) AS prev_txn_count
FROM raw_transactions GROUP BY channel, month_start
