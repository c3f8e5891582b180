-- Resolution, derived values and melted proposals of kept sheet rows.
-- include: _flags
cidx AS (
  SELECT lower(rtrim(client_name)) AS cn, count(*) AS nc, min(client_id) AS cid, min(client_name) AS cname
  FROM client_accounts WHERE is_active GROUP BY lower(rtrim(client_name))
),
pidx AS (
  SELECT p.client_id, lower(rtrim(p.plan_name)) AS pn, count(*) AS np, min(p.plan_id) AS pid,
         min(p.plan_name) AS pname
  FROM benefit_plans p JOIN client_accounts c ON c.client_id = p.client_id AND c.is_active
  WHERE p.is_active GROUP BY p.client_id, lower(rtrim(p.plan_name))
),
res0 AS (
  SELECT f.*, ci.nc, ci.cid, ci.cname, pi.np, pi.pid, pi.pname, CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+') THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS pkey
  FROM flags f
  LEFT JOIN cidx ci ON ci.cn = lower(rtrim(f.client_name))
  LEFT JOIN pidx pi ON ci.nc = 1 AND pi.client_id = ci.cid AND pi.pn = lower(rtrim(f.plan_name))
),
res1 AS (
  SELECT *, CASE WHEN lvl IS NULL OR nc IS NULL THEN 'unresolved' WHEN nc > 1 THEN 'ambiguous'
                 WHEN lvl IN (2, 6) AND np IS NULL THEN 'unresolved'
                 WHEN lvl IN (2, 6) AND np > 1 THEN 'ambiguous' ELSE 'ok' END AS entity_status
  FROM res0
),
res2 AS (
  SELECT *, CASE WHEN entity_status <> 'ok' THEN entity_status
                 WHEN lvl IN (5, 6) AND pkey IS NULL THEN 'unresolved' ELSE 'ok' END AS status
  FROM res1
),
resolved_rows AS (
  SELECT *,
    CASE WHEN status = 'ok' THEN CASE WHEN lvl IN (2, 6) THEN pid ELSE cid END END AS entity_id,
    CASE WHEN status = 'ok' THEN CASE WHEN lvl IN (2, 6) THEN pname ELSE cname END END AS entity_name,
    CASE WHEN status = 'ok' AND lvl IN (5, 6) THEN pkey END AS procedure_id
  FROM res2
),
derived AS (
  SELECT *,
    CASE WHEN ity = 'cto' THEN 'false' ELSE 'true' END AS d_show_incentives,
    CASE WHEN ity = 'dynamic' THEN 'dynamic' ELSE 'smartshopper' END AS d_provider_type,
    coalesce(di_min_incentive, '0') AS d_minimum_incentive_amount,
    coalesce(di_max_incentive, '0') AS d_maximum_incentive_amount,
    coalesce(di_savings, '0') AS d_percentage_of_savings,
    CASE WHEN lower(rtrim(hierarchy)) = 'plan treatment' AND coalesce(trim(static_tier_1), '') <> '' THEN CAST(t1_n AS VARCHAR) END AS d_static_tier_1,
    CASE WHEN lower(rtrim(hierarchy)) = 'plan treatment' AND coalesce(trim(static_tier_2), '') <> '' THEN CAST(t2_n AS VARCHAR) END AS d_static_tier_2,
    CASE WHEN lower(rtrim(hierarchy)) = 'plan treatment' AND coalesce(trim(static_tier_3), '') <> '' THEN CAST(t3_n AS VARCHAR) END AS d_static_tier_3,
    coalesce(lower(rtrim(hierarchy)) = 'plan treatment' AND (
      (coalesce(trim(static_tier_1), '') <> '' AND t1_n IS NULL)
      OR (coalesce(trim(static_tier_2), '') <> '' AND t2_n IS NULL)
      OR (coalesce(trim(static_tier_3), '') <> '' AND t3_n IS NULL)), false) AS is_bad
  FROM resolved_rows
),
melted_raw AS (
  SELECT u.sheet_id, u.line_no, u.lvl AS level, u.entity_id, u.procedure_id, c.setting_id, u.value_new
  FROM (
    SELECT sheet_id, line_no, lvl, entity_id, procedure_id, setting_name, value_new
    FROM (SELECT sheet_id, line_no, lvl, entity_id, procedure_id,
                 d_show_incentives AS show_incentives, d_provider_type AS provider_type,
                 d_minimum_incentive_amount AS minimum_incentive_amount,
                 d_maximum_incentive_amount AS maximum_incentive_amount,
                 d_percentage_of_savings AS percentage_of_savings,
                 d_static_tier_1 AS static_tier_1, d_static_tier_2 AS static_tier_2,
                 d_static_tier_3 AS static_tier_3
          FROM derived WHERE status = 'ok') d
    UNPIVOT INCLUDE NULLS (value_new FOR setting_name IN (
      show_incentives, provider_type, minimum_incentive_amount, maximum_incentive_amount,
      percentage_of_savings, static_tier_1, static_tier_2, static_tier_3))
  ) u
  JOIN setting_catalog c ON c.setting_name = u.setting_name
  WHERE u.setting_name NOT LIKE 'static_tier_%' OR u.lvl = 6
),
melted AS (
  SELECT sheet_id, min(line_no) AS line_no, level, entity_id, procedure_id, setting_id, value_new
  FROM melted_raw GROUP BY sheet_id, level, entity_id, procedure_id, setting_id, value_new
),
conflicts AS (
  SELECT sheet_id, level, entity_id, procedure_id, setting_id,
         count(DISTINCT value_new) + max(CASE WHEN value_new IS NULL THEN 1 ELSE 0 END) AS n_values,
         count(DISTINCT line_no) AS n_lines
  FROM melted_raw GROUP BY sheet_id, level, entity_id, procedure_id, setting_id
  HAVING count(DISTINCT value_new) + max(CASE WHEN value_new IS NULL THEN 1 ELSE 0 END) >= 2
),
-- include: _resolved
cfg_keys AS (
  SELECT DISTINCT level, entity_id, procedure_id, setting_id FROM melted WHERE setting_id BETWEEN 1 AND 5
),
stored AS (
  SELECT k.*, r.setting_value AS value_stored FROM cfg_keys k
  LEFT JOIN resolved r ON r.level = k.level AND r.entity_id = k.entity_id
       AND r.procedure_id IS NOT DISTINCT FROM k.procedure_id AND r.setting_id = k.setting_id
),
owned AS (
  SELECT k.*, CASE WHEN k.level IN (2, 6) THEN p.client_id ELSE k.entity_id END AS client_id,
         CASE WHEN k.level IN (2, 6) THEN k.entity_id END AS plan_id, c.default_value
  FROM cfg_keys k
  LEFT JOIN benefit_plans p ON k.level IN (2, 6) AND p.plan_id = k.entity_id
  LEFT JOIN setting_catalog c ON c.setting_id = k.setting_id
),
eff AS (
  SELECT o.level, o.entity_id, o.procedure_id, o.setting_id,
         coalesce(o_own.setting_value, o_ct.setting_value, o_pl.setting_value, o_cl.setting_value,
                  o.default_value) AS value_effective,
         CASE WHEN o_own.setting_value IS NOT NULL THEN o.level
              WHEN o_ct.setting_value IS NOT NULL THEN 5
              WHEN o_pl.setting_value IS NOT NULL THEN 2
              WHEN o_cl.setting_value IS NOT NULL THEN 1
              WHEN o.default_value IS NOT NULL THEN 9 END AS source_level
  FROM owned o
  LEFT JOIN resolved o_own ON o_own.level = o.level AND o_own.entity_id = o.entity_id
       AND o_own.procedure_id IS NOT DISTINCT FROM o.procedure_id AND o_own.setting_id = o.setting_id
  LEFT JOIN resolved o_ct ON o.level = 6 AND o_ct.level = 5 AND o_ct.entity_id = o.client_id
       AND o_ct.procedure_id = o.procedure_id AND o_ct.setting_id = o.setting_id
  LEFT JOIN resolved o_pl ON o.level = 6 AND o_pl.level = 2 AND o_pl.entity_id = o.plan_id
       AND o_pl.procedure_id IS NULL AND o_pl.setting_id = o.setting_id
  LEFT JOIN resolved o_cl ON o.level IN (2, 5, 6) AND o_cl.level = 1 AND o_cl.entity_id = o.client_id
       AND o_cl.procedure_id IS NULL AND o_cl.setting_id = o.setting_id
),
tier_keys AS (
  SELECT DISTINCT entity_id, procedure_id, setting_id FROM melted
  WHERE level = 6 AND setting_id BETWEEN 6 AND 8
),
act_tiers AS (
  SELECT plan_id, tier_number, min(tier_id) AS tier_id FROM plan_tiers WHERE is_active
  GROUP BY plan_id, tier_number
),
act_amounts AS (
  SELECT tier_id, procedure_id, max(amount) AS amount FROM tier_amounts WHERE is_active
  GROUP BY tier_id, procedure_id
),
tier_old AS (
  SELECT k.entity_id, k.procedure_id, k.setting_id, t.tier_id, CAST(a.amount AS VARCHAR) AS amount_old
  FROM tier_keys k
  LEFT JOIN act_tiers t ON t.plan_id = k.entity_id AND t.tier_number = k.setting_id - 5
  LEFT JOIN act_amounts a ON a.tier_id = t.tier_id AND a.procedure_id = k.procedure_id
),
with_old AS (
  SELECT m.sheet_id, m.level, m.entity_id, m.procedure_id, m.setting_id, m.value_new,
         s.value_stored AS value_old_stored, e.value_effective
  FROM melted m
  JOIN stored s ON s.level = m.level AND s.entity_id = m.entity_id
       AND s.procedure_id IS NOT DISTINCT FROM m.procedure_id AND s.setting_id = m.setting_id
  JOIN eff e ON e.level = m.level AND e.entity_id = m.entity_id
       AND e.procedure_id IS NOT DISTINCT FROM m.procedure_id AND e.setting_id = m.setting_id
  UNION ALL
  SELECT m.sheet_id, m.level, m.entity_id, m.procedure_id, m.setting_id, m.value_new,
         t.amount_old, t.amount_old
  FROM melted m JOIN tier_old t ON m.level = 6 AND t.entity_id = m.entity_id
       AND t.procedure_id = m.procedure_id AND t.setting_id = m.setting_id
),
