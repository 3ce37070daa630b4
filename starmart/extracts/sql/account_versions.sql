SELECT row_number() OVER (ORDER BY account_id, posted_at) AS version_sk, * EXCLUDE (posted_at),
    posted_at::DATE AS effective_date, lead(posted_at::DATE) OVER history AS expiry_date,
    lead(posted_at) OVER history IS NULL AS is_current
FROM (SELECT DISTINCT * FROM raw_accounts)
WINDOW history AS (PARTITION BY account_id ORDER BY posted_at)
