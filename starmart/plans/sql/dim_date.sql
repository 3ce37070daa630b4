SELECT strftime(c.day, '%Y%m%d')::INT AS date_id, c.day AS full_date, day(c.day)::INT AS day,
    month(c.day)::INT AS month, quarter(c.day)::INT AS quarter, year(c.day)::INT AS year,
    dayname(c.day) AS day_of_week, isodow(c.day) >= 6 AS is_weekend
FROM calendar c
