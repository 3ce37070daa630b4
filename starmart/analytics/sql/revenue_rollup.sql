SELECT grouping(province, product_category, year)::INT AS rolled_up, province, product_category,
    year, count(*) AS txn_count, count(DISTINCT account_id) AS accounts,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, year(txn_date)::INT AS year FROM booked)
LEFT JOIN branches USING (branch_id)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (province, product_category, year) HAVING count(*) > 0
