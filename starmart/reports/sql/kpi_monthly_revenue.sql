SELECT branch_name, product_name, year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM booked JOIN branches USING (branch_id) JOIN products USING (product_id)
GROUP BY ALL
