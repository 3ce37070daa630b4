WITH expected (feed, header) AS (VALUES
    ('transactions', 'transaction_id,account_id,branch_id,product_id,txn_date,amount,'
        || 'transaction_type,channel,is_fraud_flag'),
    ('customers', 'customer_id,name,dob,segment,city,province,signup_date,record_date'),
    ('loan_applications', 'application_id,customer_id,branch_id,product_id,app_date,loan_amount,'
        || 'approved,defaulted,interest_rate')
),
measured AS (
    SELECT *, string_split(line_text, '"') AS pieces,
        list_sum(list_transform(pieces, lambda piece, place:
            place % 2 * (len(string_split(piece, ',')) - 1))) AS separators
    FROM landing_lines JOIN expected USING (feed)
)
SELECT feed, file_name,
    count(*) FILTER (line_no = 1 AND replace(line_text, '"', '') = header) > 0 AS header_ok,
    count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
    count(*) FILTER (line_no > 1 AND coalesce(line_text, '') = '') AS blank_lines,
    count(*) FILTER (line_no > 1 AND line_text <> ''
        AND (len(pieces) % 2 = 0 OR separators <> len(string_split(header, ',')) - 1)
    ) AS ragged_lines
FROM measured GROUP BY feed, file_name
