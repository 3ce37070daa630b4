SELECT * EXCLUDE (posted_at) FROM account_keys
