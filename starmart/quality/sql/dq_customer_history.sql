WITH judged AS (
    SELECT customer_id, expiry_date = record_date AS is_empty,
        EXISTS (SELECT 1 FROM versions p
                WHERE p.customer_id = v.customer_id AND p.version_no = v.version_no - 1
                    AND p.segment IS NOT DISTINCT FROM v.segment
                    AND p.city IS NOT DISTINCT FROM v.city) AS is_same,
        EXISTS (SELECT 1 FROM versions l
                WHERE l.customer_id = v.customer_id AND l.record_date > v.record_date
                    AND l.posted_at < v.posted_at) AS is_late
    FROM versions v
)
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_empty) AS zero_length,
    count(*) FILTER (is_same) AS unchanged, count(*) FILTER (is_late) AS back_dated
FROM judged GROUP BY customer_id HAVING zero_length + unchanged + back_dated > 0
