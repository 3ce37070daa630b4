SELECT customer_id, tidy_name AS name, dob, segment, filled_city AS city, province, signup_date,
    record_date, posted_at
FROM versions
