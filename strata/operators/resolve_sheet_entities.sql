WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, line_no, lvl AS level, entity_id, entity_name, procedure_id, status FROM resolved_rows
