WITH loaded AS (
    SELECT *, 1 + (posted_at >= '2025-07-01')::INT + (posted_at >= '2025-10-01')::INT AS load_no
    FROM raw_accounts
)
SELECT account_sk, l.* EXCLUDE (posted_at, load_no),
    min(load_no) OVER (PARTITION BY account_id) AS first_load, load_no AS last_load
FROM loaded l JOIN account_keys USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY l.posted_at DESC) = 1
