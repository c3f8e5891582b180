SELECT 'override' AS kind,
       concat_ws('|', CAST(level AS VARCHAR), CAST(entity_id AS VARCHAR), coalesce(CAST(procedure_id AS VARCHAR), ''), CAST(setting_id AS VARCHAR)) AS key_text,
       count(*) AS n_rows, count(DISTINCT setting_value) + max(CASE WHEN setting_value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM setting_overrides GROUP BY level, entity_id, procedure_id, setting_id HAVING count(*) > 1
UNION ALL
SELECT 'tier', concat_ws('|', CAST(plan_id AS VARCHAR), CAST(tier_number AS VARCHAR)), count(*), count(DISTINCT tier_id)
FROM plan_tiers WHERE is_active GROUP BY plan_id, tier_number HAVING count(*) > 1
UNION ALL
SELECT 'amount', concat_ws('|', CAST(tier_id AS VARCHAR), CAST(procedure_id AS VARCHAR)), count(*), count(DISTINCT amount)
FROM tier_amounts WHERE is_active GROUP BY tier_id, procedure_id HAVING count(*) > 1
