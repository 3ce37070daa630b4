SELECT * FROM ${dq_audit_log} WHERE check_name = 'row_count_reconciliation'
