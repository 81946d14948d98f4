-- Tokens of every line split at single spaces (leading and inner empties kept, trailing dropped).
WITH f AS (
  SELECT file_id, body, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM text_files
), g AS (
  SELECT file_id,
         CASE WHEN body = '' THEN []::VARCHAR[]
              WHEN right(body, 1) IN (chr(10), chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM f
), l AS (
  SELECT file_id, CAST(i AS BIGINT) AS line_no, lines[i] AS line FROM g, range(1, len(lines) + 1) AS r(i)
), t AS (
  SELECT file_id, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM l
)
SELECT file_id, line_no, CAST(j AS INTEGER) AS pos, toks[j] AS token FROM t, range(1, len(toks) + 1) AS r(j)
