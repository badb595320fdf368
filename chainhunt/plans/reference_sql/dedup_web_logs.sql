SELECT DISTINCT * FROM web_logs
