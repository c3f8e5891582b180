-- Live value of change rows: stored override at the key, or the active amount for tier keys.
-- include: _resolved
lv_tiers AS (
  SELECT plan_id, tier_number, min(tier_id) AS tier_id FROM plan_tiers WHERE is_active
  GROUP BY plan_id, tier_number
),
lv_amounts AS (
  SELECT tier_id, procedure_id, max(amount) AS amount FROM tier_amounts WHERE is_active
  GROUP BY tier_id, procedure_id
),
live AS (
  SELECT d.*, CASE WHEN d.level = 6 AND d.setting_id BETWEEN 6 AND 8 THEN CAST(a.amount AS VARCHAR)
                   ELSE r.setting_value END AS live
  FROM build_changes d
  LEFT JOIN resolved r ON NOT (d.level = 6 AND d.setting_id BETWEEN 6 AND 8) AND r.level = d.level
       AND r.entity_id = d.entity_id AND r.procedure_id IS NOT DISTINCT FROM d.procedure_id
       AND r.setting_id = d.setting_id
  LEFT JOIN lv_tiers t ON d.level = 6 AND d.setting_id BETWEEN 6 AND 8 AND t.plan_id = d.entity_id
       AND t.tier_number = d.setting_id - 5
  LEFT JOIN lv_amounts a ON a.tier_id = t.tier_id AND a.procedure_id = d.procedure_id
),
