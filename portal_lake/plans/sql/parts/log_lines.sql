SELECT DISTINCT * FROM run_log
