SELECT customer_id,
    array_to_string(list_transform(
        regexp_extract_all(name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS name
FROM raw_customers
