WITH month_ends AS (
    SELECT DISTINCT least(last_day(day), (SELECT max(txn_date) FROM booked)) AS as_of FROM calendar
),
standing AS (
    SELECT as_of, segment, customer_id, as_of - max(txn_date) > 90 AS is_idle
    FROM month_ends JOIN booked ON txn_date <= as_of
    WHERE customer_id IS NOT NULL GROUP BY as_of, segment, customer_id
)
SELECT as_of, segment, count(*) AS customers, count(*) FILTER (is_idle) AS churned,
    round((churned * 100000 // count(*)) * 0.001, 2)::DECIMAL(5, 2) AS churn_rate_pct
FROM standing GROUP BY as_of, segment
