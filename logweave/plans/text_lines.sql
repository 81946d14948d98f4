-- Lines of every text file: breaks at CRLF, CR or LF; a final break adds no line; empty bodies have none.
WITH f AS (
  SELECT file_id, body, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM text_files
), g AS (
  SELECT file_id,
         CASE WHEN body = '' THEN []::VARCHAR[]
              WHEN right(body, 1) IN (chr(10), chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM f
)
SELECT file_id, CAST(i AS BIGINT) AS line_no, lines[i] AS line
FROM g, range(1, len(lines) + 1) AS r(i)
