WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, level, entity_id, procedure_id, setting_id, n_values, n_lines FROM conflicts
