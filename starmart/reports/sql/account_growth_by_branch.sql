WITH monthly AS (
    SELECT branch_id, strftime(open_date, '%Y') AS yr, strftime(open_date, '%m') AS mo,
        count(*) AS new_accounts,
        lag(count(*)) OVER (PARTITION BY branch_id ORDER BY yr NULLS FIRST, mo)
            AS prev_month_accounts
    FROM accounts GROUP BY branch_id, yr, mo
)
SELECT *, round(((new_accounts - prev_month_accounts) * 100000 // prev_month_accounts) * 0.001, 2)
    ::DECIMAL(18, 2) AS mom_growth_pct
FROM monthly
