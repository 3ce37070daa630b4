SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month, channel, transaction_type,
    count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM raw_transactions GROUP BY ALL
