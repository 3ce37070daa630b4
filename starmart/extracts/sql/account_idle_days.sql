SELECT account_id, (max(max(txn_date)) OVER () - max(txn_date))::INT AS idle_days
FROM raw_transactions GROUP BY account_id
