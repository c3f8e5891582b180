-- Drift check and next overrides for `plan_detail` (the change rows as they are applied).
-- include: _resolved
ap_tiers AS (
  SELECT plan_id, tier_number, min(tier_id) AS tier_id FROM plan_tiers WHERE is_active
  GROUP BY plan_id, tier_number
),
ap_amounts AS (
  SELECT tier_id, procedure_id, max(amount) AS amount FROM tier_amounts WHERE is_active
  GROUP BY tier_id, procedure_id
),
ap_live AS (
  SELECT d.*, t.tier_id AS active_tier,
         d.level = 6 AND d.setting_id BETWEEN 6 AND 8 AS is_tier,
         CASE WHEN d.level = 6 AND d.setting_id BETWEEN 6 AND 8 THEN CAST(a.amount AS VARCHAR)
              ELSE r.setting_value END AS live
  FROM plan_detail d
  LEFT JOIN resolved r ON NOT (d.level = 6 AND d.setting_id BETWEEN 6 AND 8) AND r.level = d.level
       AND r.entity_id = d.entity_id AND r.procedure_id IS NOT DISTINCT FROM d.procedure_id
       AND r.setting_id = d.setting_id
  LEFT JOIN ap_tiers t ON d.level = 6 AND d.setting_id BETWEEN 6 AND 8 AND t.plan_id = d.entity_id
       AND t.tier_number = d.setting_id - 5
  LEFT JOIN ap_amounts a ON a.tier_id = t.tier_id AND a.procedure_id = d.procedure_id
),
refused AS (
  SELECT count(*) > 0 AS yes FROM ap_live
  WHERE live IS DISTINCT FROM value_old
     OR (is_tier AND active_tier IS NULL
         AND regexp_full_match(trim(value_new), '[+-]?[0-9]+(\.[0-9]+)?')
         AND TRY_CAST(trim(value_new) AS DECIMAL(18,2)) IS NOT NULL)
),
cfg_changes AS (
  SELECT level, entity_id, procedure_id, setting_id, value_new FROM (
    SELECT *, row_number() OVER (PARTITION BY level, entity_id, procedure_id, setting_id
                                 ORDER BY detail_id DESC) AS rn
    FROM plan_detail WHERE setting_id BETWEEN 1 AND 5) x
  WHERE rn = 1
),
applied AS (
  SELECT o.level, o.entity_id, o.procedure_id, o.setting_id, o.setting_value
  FROM setting_overrides o
  WHERE NOT EXISTS (SELECT 1 FROM cfg_changes c WHERE c.level = o.level AND c.entity_id = o.entity_id
                    AND c.procedure_id IS NOT DISTINCT FROM o.procedure_id AND c.setting_id = o.setting_id)
  UNION ALL
  SELECT level, entity_id, procedure_id, setting_id, value_new FROM cfg_changes WHERE value_new IS NOT NULL
),
next_overrides AS (
  SELECT * FROM applied WHERE NOT (SELECT yes FROM refused)
  UNION ALL
  SELECT level, entity_id, procedure_id, setting_id, setting_value FROM setting_overrides
  WHERE (SELECT yes FROM refused)
),
