-- Case-sensitive domain of the distinct whitespace tokens of all text files (up to 20 characters).
WITH t AS (SELECT DISTINCT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files)
SELECT CAST(row_number() OVER (ORDER BY word) - 1 AS BIGINT) AS idx, replace(word, '''', '''''') AS word
FROM t WHERE length(word) <= 20
