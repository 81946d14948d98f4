-- Log table rows of two named partitions of the hot host.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records) SELECT * FROM t
WHERE vhost = 'www.brellmoor.com' AND event_date IN (DATE '2026-03-02', DATE '2026-04-02')
