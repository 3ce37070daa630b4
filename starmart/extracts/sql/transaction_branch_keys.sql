SELECT transaction_id, branch_id, branch_sk
FROM raw_transactions LEFT JOIN branch_keys USING (branch_id)
