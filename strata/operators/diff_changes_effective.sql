WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, level, entity_id, procedure_id, setting_id, value_new, CASE WHEN setting_id <= 5 THEN value_effective ELSE value_old_stored END AS value_old, value_old_stored FROM with_old WHERE value_new IS DISTINCT FROM (CASE WHEN setting_id <= 5 THEN value_effective ELSE value_old_stored END)
