SELECT DISTINCT transaction_id, txn_date, t.customer_id, v.record_date AS effective_date,
    v.segment AS segment_then, v.province AS province_then, t.segment AS segment_now
FROM booked t
LEFT JOIN versions v ON v.customer_id = t.customer_id AND v.record_date <= t.txn_date
    AND t.txn_date < coalesce(v.expiry_date, 'infinity')
