-- Registry after applying every manifest load in order: fields of the last load that set each name.
SELECT name, code, tag, vtype, case_flag, first_load, last_load FROM (
  SELECT name, code, tag, vtype, case_flag,
         row_number() OVER (PARTITION BY name ORDER BY load_id DESC) AS rn,
         CAST(min(load_id) OVER (PARTITION BY name) AS INTEGER) AS first_load,
         CAST(max(load_id) OVER (PARTITION BY name) AS INTEGER) AS last_load
  FROM dict_manifest
) WHERE rn = 1
