WITH feed_columns AS (
    SELECT table_name[5:] AS feed, column_name AS name, data_type AS kind,
        column_index = 1 AS is_id, column_name IN ('txn_date', 'record_date', 'app_date') AS is_day
    FROM duckdb_columns()
    WHERE table_name IN ('raw_transactions', 'raw_customers', 'raw_loan_applications')
        AND column_name <> 'posted_at'
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines WHERE line_text <> ''
), cells AS (
    SELECT l.line_id, l.file_name, c.*,
        len([field FOR field IN h.fields IF field = c.name]) = 1 AS is_named,
        len(l.fields) = len(h.fields) AS has_width,
        nullif(l.fields[list_position(h.fields, c.name)], '') AS cell
    FROM split l JOIN feed_columns c USING (feed)
    LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1
), parsed AS (
    SELECT line_id, feed, file_name, map(list(name), list(cell)) AS cells,
        list(cell ORDER BY name) FILTER (is_id OR feed = 'customers') AS identity,
        CASE WHEN NOT bool_and(is_named IS TRUE) THEN 'header'
             WHEN NOT bool_and((has_width AND CASE
                 WHEN cell IS NULL THEN NOT (is_id OR is_day)
                 WHEN kind = 'DATE' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                     AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL
                 WHEN kind = 'BOOLEAN' THEN lower(cell) IN ('true', 'false')
                 WHEN kind LIKE 'DECIMAL%' THEN regexp_full_match(cell, '-?\d{1,16}(\.\d\d?)?')
                     AND (name <> 'interest_rate' OR try_cast(cell AS DECIMAL(5,2)) IS NOT NULL)
                 ELSE true END) IS TRUE) THEN 'malformed' END AS problem
    FROM cells GROUP BY line_id, feed, file_name
), stored (feed, identity) AS (
    SELECT 'transactions', [transaction_id] FROM raw_transactions
    UNION SELECT 'loan_applications', [application_id] FROM raw_loan_applications
    UNION SELECT 'customers', [city, customer_id, dob::TEXT, name, province, record_date::TEXT,
                               segment, signup_date::TEXT] FROM raw_customers
), judged AS (
    SELECT p.*, CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN s.feed IS NOT NULL
            OR line_id > min(line_id) OVER (PARTITION BY p.feed, p.identity, problem) THEN 'repeat'
        WHEN p.feed = 'transactions' AND a.account_id IS NULL THEN 'quarantined'
        ELSE 'loaded' END AS outcome
    FROM parsed p
    LEFT JOIN stored s ON s.feed = p.feed AND s.identity IS NOT DISTINCT FROM p.identity
    LEFT JOIN accounts a ON a.account_id = p.cells['account_id']
)
SELECT feed, file_name, outcome, count(*) AS line_count,
    (sum(try_cast(coalesce(cells['amount'], cells['loan_amount']) AS DECIMAL(18,2)))
        FILTER (problem IS NULL))::DECIMAL(28,2) AS total_amount
FROM judged GROUP BY feed, file_name, outcome
