-- key TAB value lines of the log records; one side when the other is null; none when both are.
SELECT concat_ws(chr(9), log_key, log_line) AS line FROM access_records
WHERE log_key IS NOT NULL OR log_line IS NOT NULL
