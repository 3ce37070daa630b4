SELECT DISTINCT transaction_id, outcome, account_id, customer_id,
    strftime(txn_date, '%Y%m%d')::INT AS date_id, amount
FROM (SELECT *, 'booked' AS outcome FROM booked
      UNION ALL BY NAME SELECT *, 'quarantined' AS outcome FROM orphans)
