-- Response bytes and record count per virtual host (null hosts form one group).
SELECT vhost, CAST(sum(bytes_out) AS BIGINT) AS total_bytes, CAST(count(*) AS BIGINT) AS records
FROM access_records GROUP BY vhost
