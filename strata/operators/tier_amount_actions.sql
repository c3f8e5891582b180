WITH
-- include: _tier_actions
done AS (SELECT 1)
SELECT entity_id, procedure_id, setting_id, tier_id, amount_live, amount_new, action FROM actions2
