WITH uses AS (
    SELECT * FROM (SELECT customer_id, product_id FROM booked
                   UNION SELECT customer_id, product_id FROM raw_loan_applications WHERE approved)
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS users FROM uses)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.users AS customers_a,
    b.users AS customers_b, count(*) AS customers_both,
    count(*) * (SELECT count(DISTINCT customer_id) FROM uses) / (a.users * b.users) AS lift
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4
