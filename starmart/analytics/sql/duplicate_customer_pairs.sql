SELECT * FROM duplicates WHERE customer_a < customer_b
