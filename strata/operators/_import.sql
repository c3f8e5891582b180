-- Changes of complete sheets' accepted rows against stored values and live amounts.
-- include: _proposals
-- include: _pkey
-- include: _quarantine
-- include: _complete
pick AS (SELECT min(sheet_id) AS sid FROM complete),
-- A conflict stops an import only between rows that pass validation.
valid_melted AS (
  SELECT DISTINCT mr.* FROM melted_raw mr
  JOIN quarantine_rows q ON q.sheet_id = mr.sheet_id AND q.line_no = mr.line_no
       AND q.reason IS DISTINCT FROM 'validation'
),
valid_conflicts AS (
  SELECT sheet_id, level, entity_id, procedure_id, setting_id FROM valid_melted
  GROUP BY ALL HAVING count(DISTINCT value_new) + max(CAST(value_new IS NULL AS INT)) >= 2
),
rejected_lines AS (
  SELECT sheet_id, line_no FROM quarantine_rows WHERE reason IS NOT NULL AND reason <> 'conflict'
  UNION
  SELECT m.sheet_id, m.line_no FROM valid_melted m
  JOIN valid_conflicts c ON c.sheet_id = m.sheet_id AND c.level = m.level AND c.entity_id = m.entity_id
       AND c.procedure_id IS NOT DISTINCT FROM m.procedure_id AND c.setting_id = m.setting_id
),
accepted_changes AS (
  SELECT DISTINCT m.sheet_id, m.level, m.entity_id, m.procedure_id, m.setting_id, m.value_new
  FROM melted_raw m
  ANTI JOIN rejected_lines r ON r.sheet_id = m.sheet_id AND r.line_no = m.line_no
  WHERE m.sheet_id IN (SELECT sheet_id FROM complete)
),
import_old AS (
  SELECT a.*, s.value_stored AS old_stored, e.value_effective AS old_effective,
         CAST(NULL AS BIGINT) AS tier_id
  FROM accepted_changes a
  JOIN stored s ON s.level = a.level AND s.entity_id = a.entity_id
       AND s.procedure_id IS NOT DISTINCT FROM a.procedure_id AND s.setting_id = a.setting_id
  JOIN eff e ON e.level = a.level AND e.entity_id = a.entity_id
       AND e.procedure_id IS NOT DISTINCT FROM a.procedure_id AND e.setting_id = a.setting_id
  WHERE a.setting_id BETWEEN 1 AND 5
  UNION ALL
  SELECT a.*, t.amount_old, t.amount_old, t.tier_id
  FROM accepted_changes a JOIN tier_old t ON a.level = 6 AND t.entity_id = a.entity_id
       AND t.procedure_id = a.procedure_id AND t.setting_id = a.setting_id
  WHERE a.setting_id BETWEEN 6 AND 8
),
import_rows AS (
  SELECT sheet_id, (SELECT coalesce(max(build_id), 0) + 1 FROM change_builds) AS build_id, level, entity_id,
         procedure_id, setting_id, value_new, old_stored, old_effective,
         CASE WHEN value_new IS NULL THEN 'delete' WHEN old_stored IS NULL THEN 'insert'
              ELSE 'update' END AS operation
  FROM import_old
  WHERE NOT (setting_id BETWEEN 6 AND 8 AND tier_id IS NULL AND value_new IS NOT NULL)
),
