WITH split AS (
    SELECT line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM landing_lines
    WHERE feed = 'transactions' AND line_no > 1 AND line_text <> ''
),
judged AS (
    SELECT line_id,
        CASE
            WHEN NOT well_quoted OR len(f) <> 9 THEN 'shape'
            WHEN f[1] IS NULL THEN 'id'
            WHEN strftime(try_cast(f[5] AS DATE), '%Y-%m-%d') IS DISTINCT FROM f[5]
                OR NOT coalesce(length(f[5]) = 10 AND f[5] >= '0001', false) THEN 'date'
            WHEN NOT regexp_full_match(f[6], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'amount'
            WHEN lower(f[9]) NOT IN ('true', 'false') THEN 'flag'
        END AS problem,
        if(problem IS NULL, f, NULL) AS good
    FROM split
)
SELECT line_id, good[1] AS transaction_id, good[2] AS account_id, good[3] AS branch_id,
    good[4] AS product_id, good[5]::DATE AS txn_date, good[6]::DECIMAL(18, 2) AS amount,
    good[7] AS transaction_type, good[8] AS channel, lower(good[9]) = 'true' AS is_fraud_flag,
    problem
FROM judged
