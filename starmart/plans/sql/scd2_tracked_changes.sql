WITH openings AS (
    SELECT v.* FROM versions v
    LEFT JOIN versions p ON p.customer_id = v.customer_id AND p.version_no = v.version_no - 1
    WHERE v.segment IS DISTINCT FROM p.segment OR v.filled_city IS DISTINCT FROM p.filled_city
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, tidy_name AS name, dob, segment,
    filled_city AS city, province, record_date AS effective_date,
    lead(record_date) OVER history AS expiry_date,
    lead(record_date) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY customer_sk)
