-- Valid non-empty keypad codes whose spellings are words of the latest Englishwords_lower list.
WITH RECURSIVE latest AS (SELECT max(load_id) AS l FROM dict_lines WHERE list_name = 'Englishwords_lower'),
w AS (SELECT DISTINCT regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines WHERE list_name = 'Englishwords_lower' AND load_id = (SELECT l FROM latest) AND raw_line <> ''),
k AS (SELECT code_id, code FROM keypad_codes WHERE code IS NOT NULL AND regexp_full_match(code, '[2-9]+')),
m(d, letters) AS (
  VALUES ('2', 'abc'), ('3', 'def'), ('4', 'ghi'), ('5', 'jkl'), ('6', 'mno'), ('7', 'pqrs'), ('8', 'tuv'), ('9', 'wxyz')
), rec(code_id, code, i, spelling) AS (
  SELECT code_id, code, 0, '' FROM k
  UNION ALL
  SELECT rec.code_id, rec.code, rec.i + 1, rec.spelling || substr(m.letters, CAST(t.j AS INTEGER), 1)
  FROM rec JOIN m ON m.d = substr(rec.code, rec.i + 1, 1), range(1, 5) AS t(j)
  WHERE rec.i < length(rec.code) AND t.j <= length(m.letters)
)
SELECT DISTINCT rec.code_id, rec.code, w.word FROM rec JOIN w ON w.word = rec.spelling WHERE rec.i = length(rec.code)
