SELECT transaction_id, posted_at::DATE AS posting_day, day(posted_at)::INT AS day,
    month(posted_at)::INT AS month, quarter(posted_at)::INT AS quarter, year(posted_at)::INT AS year
FROM raw_transactions
