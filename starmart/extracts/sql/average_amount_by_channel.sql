SELECT channel,
    round(((sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::DECIMAL(30, 0) * 0.001, 2)
        ::DECIMAL(18, 2) AS avg_amount
FROM raw_transactions GROUP BY channel
