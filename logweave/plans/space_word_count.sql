-- Word counts over all text files with the single-space tokenizer.
WITH f AS (
  SELECT body, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM text_files
), g AS (
  SELECT CASE WHEN body = '' THEN []::VARCHAR[]
              WHEN right(body, 1) IN (chr(10), chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM f
), l AS (SELECT unnest(lines) AS line FROM g),
t AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word
