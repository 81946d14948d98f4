-- Words of the latest Englishwords_lower list whose digits are at most one edit away from a keypad code.
WITH latest AS (
    SELECT DISTINCT regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM dict_lines
    WHERE list_name = 'Englishwords_lower'
      AND load_id = (SELECT max(load_id) FROM dict_lines WHERE list_name = 'Englishwords_lower')
), spelled AS (
    SELECT word, translate(word, 'abcdefghijklmnopqrstuvwxyz', '22233344455566677778889999') AS digits
    FROM latest WHERE regexp_full_match(word, '[a-z]+')
)
SELECT code_id, code, word, CAST(levenshtein(code, digits) AS INTEGER) AS edits
FROM keypad_codes JOIN spelled ON levenshtein(code, digits) <= 1
