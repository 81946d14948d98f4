-- Row skeleton of every job with the remainder in the last shard (all rows in shard 0 when total < shards).
WITH j AS (
  SELECT job_id, total, shards, total // shards AS base FROM log_jobs
  WHERE total IS NOT NULL AND total >= 0 AND shards IS NOT NULL AND shards >= 1
)
SELECT job_id, CAST(r AS BIGINT) AS row_id,
       CAST(CASE WHEN base = 0 THEN 0 ELSE least(r // base, shards - 1) END AS INTEGER) AS shard,
       CAST(r - (CASE WHEN base = 0 THEN 0 ELSE least(r // base, shards - 1) END) * base AS BIGINT) AS seq
FROM j, range(0, total) AS t(r)
