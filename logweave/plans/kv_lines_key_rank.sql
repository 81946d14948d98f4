-- Written key/value lines ranked by key (null keys first).
SELECT CAST(rank() OVER (ORDER BY log_key ASC NULLS FIRST) AS BIGINT) AS rank,
       concat_ws(chr(9), log_key, log_line) AS line
FROM access_records WHERE log_key IS NOT NULL OR log_line IS NOT NULL
