SELECT * FROM raw_transactions SEMI JOIN raw_accounts USING (account_id)
