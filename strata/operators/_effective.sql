-- Effective value of settings 1-5 at every live scope, long form.
-- include: _scopes
scope_settings AS (
  SELECT s.*, k.setting_id, c.default_value
  FROM scopes s
  CROSS JOIN (VALUES (1), (2), (3), (4), (5)) k(setting_id)
  LEFT JOIN setting_catalog c ON c.setting_id = k.setting_id
),
effective AS (
  SELECT ss.level, ss.entity_id, ss.procedure_id, ss.client_id, ss.plan_id, ss.setting_id,
         coalesce(o_own.setting_value, o_ct.setting_value, o_pl.setting_value,
                  o_cl.setting_value, ss.default_value) AS value_effective,
         CASE WHEN o_own.setting_value IS NOT NULL THEN ss.level
              WHEN o_ct.setting_value IS NOT NULL THEN 5
              WHEN o_pl.setting_value IS NOT NULL THEN 2
              WHEN o_cl.setting_value IS NOT NULL THEN 1
              WHEN ss.default_value IS NOT NULL THEN 9 END AS source_level
  FROM scope_settings ss
  LEFT JOIN resolved o_own ON o_own.level = ss.level AND o_own.entity_id = ss.entity_id
       AND o_own.procedure_id IS NOT DISTINCT FROM ss.procedure_id
       AND o_own.setting_id = ss.setting_id
  LEFT JOIN resolved o_ct ON ss.level = 6 AND o_ct.level = 5 AND o_ct.entity_id = ss.client_id
       AND o_ct.procedure_id = ss.procedure_id AND o_ct.setting_id = ss.setting_id
  LEFT JOIN resolved o_pl ON ss.level = 6 AND o_pl.level = 2 AND o_pl.entity_id = ss.plan_id
       AND o_pl.procedure_id IS NULL AND o_pl.setting_id = ss.setting_id
  LEFT JOIN resolved o_cl ON ss.level IN (2, 5, 6) AND o_cl.level = 1
       AND o_cl.entity_id = ss.client_id AND o_cl.procedure_id IS NULL
       AND o_cl.setting_id = ss.setting_id
),
