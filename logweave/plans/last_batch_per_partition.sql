-- Log table after loading batches in order, each replacing the partitions it touches.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records)
SELECT * EXCLUDE (last_batch) FROM (
  SELECT *, max(load_batch) OVER (PARTITION BY event_date, vhost) AS last_batch FROM t
) WHERE load_batch = last_batch
