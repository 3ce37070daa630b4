SELECT account_id, strftime(open_date, '%Y') AS yr, strftime(open_date, '%m') AS mo
FROM raw_accounts
