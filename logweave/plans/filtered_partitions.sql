-- Log table rows of 2026-03-10..12 for the hot host or the null host.
WITH t AS (SELECT rec_id, shard, seq, ts, load_batch, log_key, log_line, vhost, bytes_out, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM access_records) SELECT * FROM t
WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12' AND (vhost = 'www.brellmoor.com' OR vhost IS NULL)
