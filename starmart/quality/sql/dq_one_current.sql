SELECT * FROM ${dq_audit_log} WHERE check_name = 'scd2_one_current_per_customer'
