-- First ten entries of the a..z step-2 slice of the case-sensitive Colors domain.
WITH latest AS (SELECT list_name, max(load_id) AS l FROM dict_lines GROUP BY list_name),
w AS (SELECT d.list_name AS name, d.line_no,
             regexp_replace(d.raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines d JOIN latest ON d.list_name = latest.list_name AND d.load_id = latest.l
      WHERE d.raw_line <> ''), d AS (
  SELECT CAST(row_number() OVER (ORDER BY word, line_no) - 1 AS BIGINT) AS idx, word
  FROM w WHERE name = 'Colors' AND length(word) <= 200
), m AS (
  SELECT idx, word, row_number() OVER (ORDER BY idx) - 1 AS p FROM d WHERE word BETWEEN 'a' AND 'z'
)
SELECT CAST(p // 2 AS BIGINT) AS idx, replace(word, '''', '''''') AS word FROM m WHERE p % 2 = 0 AND p // 2 < 10
