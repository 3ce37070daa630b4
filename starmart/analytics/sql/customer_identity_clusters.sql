WITH RECURSIVE reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, customer_b FROM reachable JOIN duplicates ON customer_a = other
)
SELECT customer_id, min(other) AS identity_id, count(*) AS identity_size
FROM reachable GROUP BY customer_id
