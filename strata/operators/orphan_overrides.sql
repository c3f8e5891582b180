WITH k AS (SELECT DISTINCT level, entity_id, procedure_id, setting_id FROM setting_overrides)
SELECT * FROM (
  SELECT k.level, k.entity_id, k.procedure_id, k.setting_id,
    CASE WHEN k.level NOT IN (1, 2, 5, 6) THEN 'unsupported level'
         WHEN s.setting_id IS NULL THEN 'unknown setting'
         WHEN NOT s.is_implemented THEN 'unimplemented setting'
         WHEN (k.level IN (1, 5) AND c.client_id IS NULL) OR (k.level IN (2, 6) AND p.plan_id IS NULL) THEN 'missing entity'
         WHEN (k.level IN (1, 5) AND NOT c.is_active) OR (k.level IN (2, 6) AND (NOT p.is_active OR NOT coalesce(pc.is_active, false))) THEN 'inactive entity'
    END AS problem
  FROM k
  LEFT JOIN setting_catalog s ON s.setting_id = k.setting_id
  LEFT JOIN client_accounts c ON k.level IN (1, 5) AND c.client_id = k.entity_id
  LEFT JOIN benefit_plans p ON k.level IN (2, 6) AND p.plan_id = k.entity_id
  LEFT JOIN client_accounts pc ON pc.client_id = p.client_id) x
WHERE problem IS NOT NULL
