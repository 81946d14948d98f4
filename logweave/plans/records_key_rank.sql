-- Rank of every log record by its key in byte order, null keys first; equal keys share a rank.
SELECT CAST(rank() OVER (ORDER BY log_key ASC NULLS FIRST) AS BIGINT) AS rank, rec_id, log_key, log_line
FROM access_records
