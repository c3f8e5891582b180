-- First rejection reason of every kept row (null when accepted); needs _proposals and _pkey.
conflict_lines AS (
  SELECT DISTINCT mr.sheet_id, mr.line_no FROM melted_raw mr
  JOIN conflicts c ON c.sheet_id = mr.sheet_id AND c.level = mr.level AND c.entity_id = mr.entity_id
       AND c.procedure_id IS NOT DISTINCT FROM mr.procedure_id AND c.setting_id = mr.setting_id
),
quarantine_rows AS (
  SELECT DISTINCT rr.sheet_id, rr.line_no,
    CASE WHEN NOT (v01 AND v02 AND v03 AND v04 AND v05 AND v06 AND v07 AND v08 AND v09 AND v10
                   AND v11 AND v12 AND v13 AND v14) THEN 'validation'
         WHEN lvl IS NULL THEN 'unsupported level'
         WHEN entity_status = 'unresolved' THEN 'unresolved entity'
         WHEN entity_status = 'ambiguous' THEN 'ambiguous entity'
         WHEN lvl IN (5, 6) AND (pkey IS NULL OR pkey IN (SELECT procedure_id FROM shared_keys)) THEN 'bad procedure key'
         WHEN cl.sheet_id IS NOT NULL THEN 'conflict' END AS reason
  FROM resolved_rows rr
  LEFT JOIN conflict_lines cl ON cl.sheet_id = rr.sheet_id AND cl.line_no = rr.line_no
),
