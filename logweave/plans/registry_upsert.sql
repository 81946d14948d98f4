-- Registry of load 1 upserted with load 2.
SELECT name, code, tag, vtype, case_flag, 'incoming' AS source FROM dict_manifest WHERE load_id = 2
UNION ALL
SELECT name, code, tag, vtype, case_flag, 'current' AS source FROM dict_manifest c
WHERE load_id = 1 AND NOT EXISTS (SELECT 1 FROM dict_manifest i WHERE i.load_id = 2 AND i.name = c.name)
