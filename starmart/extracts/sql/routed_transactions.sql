SELECT transaction_id, account_id, true AS booked FROM booked
UNION ALL
SELECT transaction_id, account_id, false FROM orphans
