WITH totals (kpi, row_count, total) AS (
    SELECT 'kpi_monthly_revenue', count(*), sum(total_amount)::DECIMAL(29, 3)
        FROM ${kpi_monthly_revenue}
    UNION ALL SELECT 'kpi_churn_rate', count(*), sum(churn_rate_pct)::DECIMAL(29, 3)
        FROM ${kpi_churn_rate}
    UNION ALL SELECT 'kpi_loan_default_rate', count(*), sum(default_rate_pct)::DECIMAL(29, 3)
        FROM ${kpi_loan_default_rate}
    UNION ALL SELECT 'kpi_fraud_rate', count(*), sum(fraud_rate_pct)::DECIMAL(29, 3)
        FROM ${kpi_fraud_rate}
    UNION ALL SELECT 'kpi_avg_txn_by_segment', count(*), sum(avg_txn_value)::DECIMAL(29, 3)
        FROM ${kpi_avg_txn_by_segment}
    UNION ALL SELECT 'kpi_account_growth', count(*), sum(mom_growth_pct)::DECIMAL(29, 3)
        FROM ${kpi_account_growth}
    UNION ALL SELECT 'kpi_lifetime_value', count(*),
        sum(avg_customer_lifetime_value)::DECIMAL(29, 3) FROM ${kpi_lifetime_value}
)
SELECT kpi, row_count, total AS control_total FROM totals
