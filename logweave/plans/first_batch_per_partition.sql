-- Log table after loading batches in order and skipping rows of partitions that already exist.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records)
SELECT * EXCLUDE (first_batch) FROM (
  SELECT *, min(load_batch) OVER (PARTITION BY event_date, vhost) AS first_batch FROM t
) WHERE load_batch = first_batch
