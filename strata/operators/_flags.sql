-- Distinct kept sheet rows with their level and the fourteen rule flags.
kept AS (
  SELECT DISTINCT * FROM sheet_rows WHERE modify_type IS NOT NULL
),
act_clients AS (
  SELECT DISTINCT lower(rtrim(client_name)) AS cn FROM client_accounts WHERE is_active
),
act_pairs AS (
  SELECT DISTINCT lower(rtrim(c.client_name)) AS pc, lower(rtrim(p.plan_name)) AS pp
  FROM benefit_plans p JOIN client_accounts c ON c.client_id = p.client_id
  WHERE p.is_active AND c.is_active
),
cat_codes AS (
  SELECT DISTINCT lower(trim(treatment_code)) AS tc FROM treatment_catalog
),
typed AS (
  SELECT k.*,
    CASE lower(rtrim(hierarchy)) WHEN 'client' THEN 1 WHEN 'plan' THEN 2
         WHEN 'client treatment' THEN 5 WHEN 'plan treatment' THEN 6 END AS lvl,
    lower(rtrim(incentive_type)) AS ity,
    CASE WHEN regexp_full_match(trim(di_savings), '[+-]?[0-9]+') THEN TRY_CAST(trim(di_savings) AS INTEGER) END AS sav_i,
    CASE WHEN regexp_full_match(trim(di_max_incentive), '[+-]?[0-9]+') THEN TRY_CAST(trim(di_max_incentive) AS INTEGER) END AS max_i,
    CASE WHEN regexp_full_match(trim(di_min_incentive), '[+-]?[0-9]+') THEN TRY_CAST(trim(di_min_incentive) AS INTEGER) END AS min_i,
    CASE WHEN regexp_full_match(trim(static_tier_1), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(static_tier_1) AS DECIMAL(18,2)) END AS t1_n,
    CASE WHEN regexp_full_match(trim(static_tier_2), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(static_tier_2) AS DECIMAL(18,2)) END AS t2_n,
    CASE WHEN regexp_full_match(trim(static_tier_3), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(static_tier_3) AS DECIMAL(18,2)) END AS t3_n,
    ac.cn IS NOT NULL AS has_client, ap.pc IS NOT NULL AS has_plan, cc.tc IS NOT NULL AS has_code
  FROM kept k
  LEFT JOIN act_clients ac ON ac.cn = lower(rtrim(k.client_name))
  LEFT JOIN act_pairs ap ON ap.pc = lower(rtrim(k.client_name)) AND ap.pp = lower(rtrim(k.plan_name))
  LEFT JOIN cat_codes cc ON cc.tc = lower(trim(k.treatment_code))
),
flags AS (
  SELECT *,
    coalesce(client_name IS NOT NULL AND has_client, false) AS v01,
    coalesce((lvl IN (2, 6) AND plan_name IS NOT NULL AND has_plan) OR (lvl IN (1, 5) AND plan_name IS NULL), false) AS v02,
    coalesce((lvl IN (5, 6) AND treatment_code IS NOT NULL AND has_code) OR (lvl IN (1, 2) AND treatment_code IS NULL), false) AS v03,
    lvl IS NOT NULL AS v04,
    coalesce(lower(rtrim(modify_type)) IN ('update', 'insert', 'delete'), false) AS v05,
    coalesce(ity IN ('dynamic', 'static', 'cto'), false) AS v06,
    ticket IS NOT NULL AS v07,
    coalesce(di_savings IS NULL OR sav_i BETWEEN 0 AND 100, false) AS v08,
    coalesce(di_max_incentive IS NULL OR max_i >= 0, false) AS v09,
    coalesce(di_min_incentive IS NULL OR min_i >= 0, false) AS v10,
    coalesce(static_tier_1 IS NULL OR (t1_n IS NOT NULL AND TRY_CAST(trim(static_tier_1) AS DOUBLE) >= 0), false) AS v11,
    coalesce(static_tier_2 IS NULL OR (t2_n IS NOT NULL AND TRY_CAST(trim(static_tier_2) AS DOUBLE) >= 0), false) AS v12,
    coalesce(static_tier_3 IS NULL OR (t3_n IS NOT NULL AND TRY_CAST(trim(static_tier_3) AS DOUBLE) >= 0), false) AS v13,
    coalesce(ity NOT IN ('dynamic', 'static', 'cto')
      OR (ity = 'cto' AND di_savings IS NULL AND di_max_incentive IS NULL AND di_min_incentive IS NULL
          AND static_tier_1 IS NULL AND static_tier_2 IS NULL AND static_tier_3 IS NULL)
      OR (ity = 'dynamic' AND sav_i IS NOT NULL AND max_i IS NOT NULL AND min_i IS NOT NULL
          AND max_i > min_i AND static_tier_1 IS NULL AND static_tier_2 IS NULL AND static_tier_3 IS NULL)
      OR (ity = 'static' AND di_savings IS NULL AND di_max_incentive IS NULL AND di_min_incentive IS NULL
          AND t1_n IS NOT NULL AND (t2_n IS NOT NULL OR static_tier_2 IS NULL)
          AND (t3_n IS NOT NULL OR static_tier_3 IS NULL)), false) AS v14
  FROM typed
),
errors AS (
  SELECT sheet_id, line_no, error_type FROM flags
  UNPIVOT (passed FOR error_type IN (
    v01 AS 'Client', v02 AS 'Plan', v03 AS 'Treatment', v04 AS 'Hierarchy', v05 AS 'Modify Type',
    v06 AS 'Incentive Type', v07 AS 'Ticket', v08 AS 'DI Savings', v09 AS 'DI Max Incentive',
    v10 AS 'DI Min Incentive', v11 AS 'Static Tier 1', v12 AS 'Static Tier 2',
    v13 AS 'Static Tier 3', v14 AS 'Incentive Type Parameters'))
  WHERE NOT passed
),
