-- Every spelling of every valid keypad code, built letter by letter (first letter varies fastest).
WITH RECURSIVE k AS (
  SELECT code_id, code FROM keypad_codes WHERE code IS NOT NULL AND regexp_full_match(code, '[2-9]*')
), m(d, letters) AS (
  VALUES ('2', 'abc'), ('3', 'def'), ('4', 'ghi'), ('5', 'jkl'), ('6', 'mno'), ('7', 'pqrs'), ('8', 'tuv'), ('9', 'wxyz')
), rec(code_id, code, i, spelling, pos, mult) AS (
  SELECT code_id, code, 0, '', CAST(0 AS BIGINT), CAST(1 AS BIGINT) FROM k
  UNION ALL
  SELECT rec.code_id, rec.code, rec.i + 1, rec.spelling || substr(m.letters, CAST(t.j AS INTEGER), 1),
         rec.pos + (t.j - 1) * rec.mult, rec.mult * length(m.letters)
  FROM rec JOIN m ON m.d = substr(rec.code, rec.i + 1, 1), range(1, 5) AS t(j)
  WHERE rec.i < length(rec.code) AND t.j <= length(m.letters)
)
SELECT code_id, code, CAST(pos AS BIGINT) AS pos, spelling FROM rec WHERE i = length(code)
