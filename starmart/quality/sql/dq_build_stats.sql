SELECT * FROM ${dq_audit_log} WHERE ends_with(check_name, '_build')
