WITH
-- include: _scopes
done AS (SELECT 1)
SELECT DISTINCT level, entity_id, procedure_id FROM scopes
