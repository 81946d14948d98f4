-- Log table left by loading batches in order until the first batch that hits an existing partition.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records),
f AS (SELECT *, min(load_batch) OVER (PARTITION BY event_date, vhost) AS first_batch FROM t),
stop AS (SELECT min(load_batch) AS b FROM f WHERE load_batch > first_batch)
SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, event_date FROM t
WHERE load_batch < coalesce((SELECT b FROM stop), 2147483647)
