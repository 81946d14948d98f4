-- Log table rows of the 2026-03-07 partitions.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records) SELECT * FROM t WHERE event_date = DATE '2026-03-07'
