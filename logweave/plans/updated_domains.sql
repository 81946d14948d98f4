-- Domains of all word lists after load 2 replaced the lists it has words for, each entry with its number before.
WITH words AS (
    SELECT load_id, list_name AS name, regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM dict_lines WHERE load_id IN (1, 2) AND raw_line <> ''
), kept AS (
    SELECT 'old' AS state, name, word FROM words WHERE load_id = 1
    UNION ALL
    SELECT 'new', name, word FROM words WHERE load_id = 2 OR name NOT IN (SELECT name FROM words WHERE load_id = 2)
), numbered AS (
    SELECT state, name, word, row_number() OVER (PARTITION BY state, name ORDER BY word) - 1 AS idx,
           row_number() OVER (PARTITION BY state, name, word) AS copy
    FROM kept WHERE length(word) <= 200
), states AS (
    SELECT state, name, word, idx, row_number() OVER (PARTITION BY state, name, word ORDER BY idx) AS copy FROM numbered
)
SELECT n.name, n.idx, replace(n.word, '''', '''''') AS word, o.idx AS old_idx
FROM states n LEFT JOIN states o ON o.state = 'old' AND o.name = n.name AND o.word = n.word AND o.copy = n.copy
WHERE n.state = 'new'
