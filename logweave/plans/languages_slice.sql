-- Every third entry of the Languages domain whose lower-cased word lies between b and n.
WITH latest AS (SELECT list_name, max(load_id) AS l FROM dict_lines GROUP BY list_name),
w AS (SELECT d.list_name AS name, d.line_no,
             regexp_replace(d.raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines d JOIN latest ON d.list_name = latest.list_name AND d.load_id = latest.l
      WHERE d.raw_line <> ''), d AS (
  SELECT CAST(row_number() OVER (ORDER BY lower(word), word, line_no) - 1 AS BIGINT) AS idx, word
  FROM w WHERE name = 'Languages' AND length(word) <= 12
), m AS (
  SELECT idx, word, row_number() OVER (ORDER BY idx) - 1 AS p FROM d WHERE lower(word) BETWEEN 'b' AND 'n'
)
SELECT CAST(p // 3 AS BIGINT) AS idx, idx AS domain_idx, replace(word, '''', '''''') AS word FROM m WHERE p % 3 = 0
