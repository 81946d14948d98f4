-- Words of the lists declared by the first manifest load, with their registry fields.
WITH w AS (SELECT load_id, list_name AS name, line_no,
             regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
      FROM dict_lines WHERE raw_line <> '')
SELECT m.name, m.code, m.tag, m.vtype, m.case_flag, w.line_no, w.word
FROM dict_manifest m JOIN w ON w.name = m.name AND w.load_id = 1 WHERE m.load_id = 1
