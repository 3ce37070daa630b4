SELECT * FROM ${dq_audit_log} WHERE check_name = 'dedup_exact_rows'
