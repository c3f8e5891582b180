WITH
-- include: _resolved
own AS (
  SELECT r.*, CASE WHEN r.level IN (2, 6) THEN p.client_id ELSE r.entity_id END AS client_id,
         CASE WHEN r.level IN (2, 6) THEN r.entity_id END AS plan_id, c.default_value
  FROM resolved r
  LEFT JOIN benefit_plans p ON r.level IN (2, 6) AND p.plan_id = r.entity_id
  LEFT JOIN setting_catalog c ON c.setting_id = r.setting_id
  WHERE r.level IN (1, 2, 5, 6) AND r.setting_id BETWEEN 1 AND 5 AND r.setting_value IS NOT NULL
    AND ((r.level IN (5, 6)) = (r.procedure_id IS NOT NULL))
),
inh AS (
  SELECT o.*, coalesce(o_ct.setting_value, o_pl.setting_value, o_cl.setting_value, o.default_value) AS inherited
  FROM own o
  LEFT JOIN resolved o_ct ON o.level = 6 AND o_ct.level = 5 AND o_ct.entity_id = o.client_id
       AND o_ct.procedure_id = o.procedure_id AND o_ct.setting_id = o.setting_id
  LEFT JOIN resolved o_pl ON o.level = 6 AND o_pl.level = 2 AND o_pl.entity_id = o.plan_id
       AND o_pl.procedure_id IS NULL AND o_pl.setting_id = o.setting_id
  LEFT JOIN resolved o_cl ON o.level IN (2, 5, 6) AND o_cl.level = 1 AND o_cl.entity_id = o.client_id
       AND o_cl.procedure_id IS NULL AND o_cl.setting_id = o.setting_id
)
SELECT level, entity_id, procedure_id, setting_id, setting_value, inherited FROM inh
WHERE lower(rtrim(setting_value)) = lower(rtrim(inherited))
