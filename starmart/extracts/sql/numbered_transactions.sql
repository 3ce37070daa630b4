SELECT row_number() OVER (ORDER BY posted_at, transaction_id) AS transaction_sk, *
FROM (SELECT DISTINCT posted_at, transaction_id FROM raw_transactions)
