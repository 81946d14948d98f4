-- Row skeleton of every job with equal shards; the remainder rows are dropped.
WITH j AS (
  SELECT job_id, total, shards, total // shards AS base FROM log_jobs
  WHERE total IS NOT NULL AND total >= 0 AND shards IS NOT NULL AND shards >= 1
)
SELECT job_id, CAST(r AS BIGINT) AS row_id, CAST(r // base AS INTEGER) AS shard, CAST(r % base AS BIGINT) AS seq
FROM j, range(0, base * shards) AS t(r)
WHERE base > 0
