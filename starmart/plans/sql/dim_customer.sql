SELECT customer_sk, customer_id, tidy_name AS name, dob, segment, filled_city AS city, province,
    record_date AS effective_date, expiry_date, is_current
FROM versions
