WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, line_no, level, entity_id, procedure_id, setting_id, value_new FROM melted
