WITH stays AS (
    SELECT * FROM versions
    QUALIFY version_no = 1
        OR segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY version_no)
),
moves AS (
    SELECT *, lag(segment) OVER history AS from_segment,
        record_date - lag(record_date) OVER history AS days_before
    FROM stays WINDOW history AS (PARTITION BY customer_id ORDER BY version_no)
)
SELECT year(record_date)::INT AS year, from_segment, segment AS to_segment, count(*) AS moves,
    count(DISTINCT customer_id) AS customers, avg(days_before) AS avg_days_before
FROM moves WHERE version_no > 1 GROUP BY ALL
