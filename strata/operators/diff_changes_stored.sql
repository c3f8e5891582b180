WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, level, entity_id, procedure_id, setting_id, value_new, value_old_stored AS value_old FROM with_old WHERE value_new IS DISTINCT FROM value_old_stored
