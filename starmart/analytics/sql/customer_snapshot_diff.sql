WITH earlier AS (
    SELECT * FROM versions WHERE posted_at < TIMESTAMP '2025-01-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY customer_id)
)
SELECT n.customer_id, if(o.customer_id IS NULL, 'added', 'changed') AS change_type,
    o.segment AS old_segment, n.segment AS new_segment,
    o.filled_city AS old_city, n.filled_city AS new_city,
    o.province AS old_province, n.province AS new_province
FROM customers n LEFT JOIN earlier o ON o.customer_id = n.customer_id
WHERE o.segment IS DISTINCT FROM n.segment OR o.filled_city IS DISTINCT FROM n.filled_city
    OR o.province IS DISTINCT FROM n.province
