SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    1 + (posted_at >= '2025-07-01')::INT + (posted_at >= '2025-10-01')::INT AS load_no,
    count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * FROM booked) GROUP BY ALL
