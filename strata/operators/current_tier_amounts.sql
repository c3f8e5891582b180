WITH
-- include: _proposals
done AS (SELECT 1)
SELECT entity_id, procedure_id, setting_id, tier_id, amount_old FROM tier_old
