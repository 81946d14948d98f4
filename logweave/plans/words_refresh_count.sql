-- Words of load 1 refreshed from load 2 where the word count of a sent list changed.
WITH w AS (SELECT load_id, list_name AS name, line_no,
             regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines WHERE raw_line <> ''),
sent AS (SELECT DISTINCT list_name AS name FROM dict_lines WHERE load_id = 2),
n2 AS (SELECT s.name, count(w.word) AS c FROM sent s LEFT JOIN w ON w.name = s.name AND w.load_id = 2 GROUP BY s.name),
n1 AS (SELECT name, count(*) AS c FROM w WHERE load_id = 1 GROUP BY name),
changed AS (SELECT n2.name FROM n2 LEFT JOIN n1 ON n1.name = n2.name WHERE n2.c <> coalesce(n1.c, 0))
SELECT name, line_no, word, CAST(1 AS INTEGER) AS from_load FROM w
WHERE load_id = 1 AND name NOT IN (SELECT name FROM changed)
UNION ALL
SELECT name, line_no, word, CAST(2 AS INTEGER) AS from_load FROM w
WHERE load_id = 2 AND name IN (SELECT name FROM changed)
