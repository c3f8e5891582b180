-- Tier actions of the largest build.
-- include: _largest
act_tiers AS (
  SELECT plan_id, tier_number, min(tier_id) AS tier_id FROM plan_tiers WHERE is_active
  GROUP BY plan_id, tier_number
),
act_amounts AS (
  SELECT tier_id, procedure_id, max(amount) AS amount FROM tier_amounts WHERE is_active
  GROUP BY tier_id, procedure_id
),
actions AS (
  SELECT d.detail_id, d.entity_id, d.procedure_id, d.setting_id, t.tier_id, a.amount AS amount_live,
         CASE WHEN regexp_full_match(trim(d.value_new), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(d.value_new) AS DECIMAL(18,2)) END AS amount_new
  FROM build_changes d
  LEFT JOIN act_tiers t ON t.plan_id = d.entity_id AND t.tier_number = d.setting_id - 5
  LEFT JOIN act_amounts a ON a.tier_id = t.tier_id AND a.procedure_id = d.procedure_id
  WHERE d.build_id = (SELECT build_id FROM largest) AND d.level = 6 AND d.setting_id BETWEEN 6 AND 8
),
actions2 AS (
  SELECT *, CASE WHEN tier_id IS NULL AND amount_new IS NOT NULL THEN 'reject'
                 WHEN amount_new IS NULL THEN 'delete'
                 WHEN amount_live IS NULL THEN 'insert' ELSE 'update' END AS action
  FROM actions
),
