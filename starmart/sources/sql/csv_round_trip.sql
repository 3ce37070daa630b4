SELECT nullif(customer_id, '') AS customer_id, nullif(name, '') AS name, dob,
    nullif(segment, '') AS segment, nullif(city, '') AS city, nullif(province, '') AS province,
    signup_date, record_date, posted_at
FROM raw_customers
