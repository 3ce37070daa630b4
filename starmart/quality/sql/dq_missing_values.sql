SELECT * FROM ${dq_audit_log} WHERE check_name = 'null_city_handling'
