SELECT branch_id, customer_id, held AS accounts, segment,
    (b.province = c.province) IS NOT TRUE AS masked,
    if(masked, NULL, name) AS name, if(masked, NULL, dob) AS dob, if(masked, NULL, c.city) AS city
FROM (SELECT branch_id, customer_id, count(*) AS held FROM accounts GROUP BY ALL)
JOIN branches b USING (branch_id)
JOIN customers c USING (customer_id)
