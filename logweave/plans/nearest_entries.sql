-- Each corpus word with the entries of the latest Englishwords list just before and after it.
WITH words AS (
    SELECT DISTINCT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files
), entries AS (
    SELECT DISTINCT regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry
    FROM dict_lines
    WHERE list_name = 'Englishwords'
      AND load_id = (SELECT max(load_id) FROM dict_lines WHERE list_name = 'Englishwords')
)
SELECT word, coalesce(bool_or(entry = word), false) AS listed,
       max(entry) FILTER (entry < word) AS before_word, min(entry) FILTER (entry > word) AS after_word
FROM words LEFT JOIN entries ON entry <> ''
GROUP BY word
