WITH month_ends AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (SELECT unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY)) AS day
          FROM versions)
)
SELECT month_end, segment, province, count(*) AS customers
FROM month_ends
JOIN versions ON record_date <= month_end AND month_end < coalesce(expiry_date, 'infinity')
GROUP BY ALL
