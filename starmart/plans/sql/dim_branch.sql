SELECT * FROM branch_keys
