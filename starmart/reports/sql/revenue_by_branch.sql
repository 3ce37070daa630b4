SELECT branch_name, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM booked JOIN branches USING (branch_id) GROUP BY branch_name
