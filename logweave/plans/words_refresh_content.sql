-- Words of load 1 refreshed from load 2 where the multiset of words of a sent list changed.
WITH w AS (SELECT load_id, list_name AS name, line_no,
             regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines WHERE raw_line <> ''),
sent AS (SELECT DISTINCT list_name AS name FROM dict_lines WHERE load_id = 2),
a AS (SELECT name, word, count(*) AS c FROM w WHERE load_id = 1 AND name IN (SELECT name FROM sent) GROUP BY ALL),
b AS (SELECT name, word, count(*) AS c FROM w WHERE load_id = 2 GROUP BY ALL),
changed AS (
  SELECT DISTINCT coalesce(a.name, b.name) AS name FROM a FULL OUTER JOIN b ON a.name = b.name AND a.word = b.word
  WHERE coalesce(a.c, 0) <> coalesce(b.c, 0)
)
SELECT name, line_no, word, CAST(1 AS INTEGER) AS from_load FROM w
WHERE load_id = 1 AND name NOT IN (SELECT name FROM changed)
UNION ALL
SELECT name, line_no, word, CAST(2 AS INTEGER) AS from_load FROM w
WHERE load_id = 2 AND name IN (SELECT name FROM changed)
