-- For each keypad code, the every-n-th slice of the latest Englishwords_lower list between its first and last spelling.
WITH words AS (
    SELECT regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM dict_lines
    WHERE list_name = 'Englishwords_lower' AND raw_line <> ''
      AND load_id = (SELECT max(load_id) FROM dict_lines WHERE list_name = 'Englishwords_lower')
), domain AS (
    SELECT word, row_number() OVER (ORDER BY word) - 1 AS idx FROM words WHERE length(word) <= 200
), requests AS (
    SELECT code_id, translate(code, '23456789', 'adgjmptw') AS lower_bound,
           translate(code, '23456789', 'cfilosvz') AS upper_bound, length(code) AS step
    FROM keypad_codes WHERE regexp_full_match(code, '[2-9]+')
), matches AS (
    SELECT r.*, d.idx, replace(d.word, '''', '''''') AS word,
           row_number() OVER (PARTITION BY code_id ORDER BY d.idx) - 1 AS place
    FROM requests r LEFT JOIN domain d ON d.word BETWEEN r.lower_bound AND r.upper_bound
)
SELECT code_id, lower_bound, upper_bound, CAST(step AS INTEGER) AS step, count(idx) AS size, min(idx) AS start_idx,
       arg_min(word, idx) AS first_word, arg_max(word, idx) AS last_word
FROM matches WHERE place % step = 0
GROUP BY code_id, lower_bound, upper_bound, step
