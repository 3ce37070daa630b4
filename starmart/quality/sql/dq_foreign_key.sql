SELECT * FROM ${dq_audit_log} WHERE starts_with(check_name, 'fk_integrity')
