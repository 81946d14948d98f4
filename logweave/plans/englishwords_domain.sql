-- Case-insensitive domain of Englishwords.
WITH latest AS (SELECT list_name, max(load_id) AS l FROM dict_lines GROUP BY list_name),
w AS (SELECT d.list_name AS name, d.line_no,
             regexp_replace(d.raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines d JOIN latest ON d.list_name = latest.list_name AND d.load_id = latest.l
      WHERE d.raw_line <> '')
SELECT CAST(row_number() OVER (ORDER BY lower(word), word, line_no) - 1 AS BIGINT) AS idx,
       replace(word, '''', '''''') AS word
FROM w WHERE name = 'Englishwords' AND length(word) <= 200
