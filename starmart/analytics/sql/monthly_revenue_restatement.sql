SELECT branch_id, year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    count(*) FILTER (NOT late) AS reported_txns,
    coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS reported_amount,
    count(*) FILTER (late) AS late_txns,
    coalesce(sum(amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount,
    (reported_amount + late_amount)::DECIMAL(28, 2) AS restated_amount,
    max(posted_at::DATE) FILTER (late) AS settled_on
FROM (SELECT *, date_trunc('month', posted_at) > date_trunc('month', txn_date) AS late FROM booked)
GROUP BY 1, 2, 3 HAVING late_txns > 0
