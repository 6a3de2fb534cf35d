SELECT * FROM @log_lines WHERE step_name = 'publish' AND outcome = 'succeeded'
