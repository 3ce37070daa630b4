SELECT segment, year(txn_date)::INT AS year, count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM booked WHERE customer_id IS NOT NULL AND isodow(txn_date) >= 6 GROUP BY ALL
