SELECT * EXCLUDE (logged_at), logged_at FROM body_log_raw
