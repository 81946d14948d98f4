-- One statistics row per column of the students table.
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_count, CAST(min(id) AS VARCHAR) AS min_value,
       CAST(max(id) AS VARCHAR) AS max_value, CAST(NULL AS BIGINT) AS total_length, CAST(NULL AS BIGINT) AS max_length
FROM students
UNION ALL
SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name), min(name), max(name),
       CAST(sum(length(name)) AS BIGINT), CAST(max(length(name)) AS BIGINT)
FROM students
