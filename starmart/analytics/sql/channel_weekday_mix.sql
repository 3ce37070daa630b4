SELECT year(txn_date)::INT AS year, dayname(txn_date) AS day_of_week,
    isodow(txn_date) >= 6 AS is_weekend,
    count(*) FILTER (channel = 'branch') AS branch_txns,
    count(*) FILTER (channel = 'atm') AS atm_txns,
    count(*) FILTER (channel = 'online') AS online_txns,
    count(*) FILTER (channel = 'mobile') AS mobile_txns,
    count(*) - branch_txns - atm_txns - online_txns - mobile_txns AS other_txns
FROM booked GROUP BY 1, 2, 3
