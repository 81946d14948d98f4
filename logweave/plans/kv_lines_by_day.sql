-- key TAB value lines of the log records routed by UTC event day.
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d') AS route, concat_ws(chr(9), log_key, log_line) AS line
FROM access_records WHERE log_key IS NOT NULL OR log_line IS NOT NULL
