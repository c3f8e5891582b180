WITH
-- include: _proposals
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, setting_id, value_effective, source_level FROM eff
