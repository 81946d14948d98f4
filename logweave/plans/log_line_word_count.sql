-- Whitespace word counts over the values of all log records.
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(log_line, '[^ \t\n\r\f]+')) AS word FROM access_records
      WHERE log_line IS NOT NULL)
GROUP BY word
