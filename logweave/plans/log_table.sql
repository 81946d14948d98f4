-- Every log record with its UTC event day.
SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records
