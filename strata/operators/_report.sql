-- The settings matrix and program type per live scope.
-- include: _effective
tier_rows AS (
  SELECT t.plan_id, a.procedure_id,
         max(CASE WHEN t.tier_number = 1 THEN a.amount END) AS tier_1,
         max(CASE WHEN t.tier_number = 2 THEN a.amount END) AS tier_2,
         max(CASE WHEN t.tier_number = 3 THEN a.amount END) AS tier_3
  FROM tier_amounts a JOIN plan_tiers t ON t.tier_id = a.tier_id
  WHERE a.is_active AND t.is_active
  GROUP BY t.plan_id, a.procedure_id
),
matrix AS (
  SELECT e.level, e.entity_id, e.procedure_id, any_value(e.client_id) AS client_id,
         max(CASE WHEN setting_id = 1 THEN value_effective END) AS show_incentives,
         max(CASE WHEN setting_id = 2 THEN value_effective END) AS provider_type,
         CAST(trunc(TRY_CAST(trim(max(CASE WHEN setting_id = 3 THEN value_effective END)) AS DECIMAL(18,2))) AS INTEGER) AS minimum_incentive_amount,
         CAST(trunc(TRY_CAST(trim(max(CASE WHEN setting_id = 4 THEN value_effective END)) AS DECIMAL(18,2))) AS INTEGER) AS maximum_incentive_amount,
         CAST(trunc(TRY_CAST(trim(max(CASE WHEN setting_id = 5 THEN value_effective END)) AS DECIMAL(18,2))) AS INTEGER) AS percentage_of_savings
  FROM effective e
  GROUP BY e.level, e.entity_id, e.procedure_id
),
report AS (
  SELECT m.level, m.entity_id, m.procedure_id, m.client_id, m.show_incentives, m.provider_type,
         m.minimum_incentive_amount, m.maximum_incentive_amount, m.percentage_of_savings,
         CASE WHEN m.level = 6 THEN tr.tier_1 END AS static_tier_1,
         CASE WHEN m.level = 6 THEN tr.tier_2 END AS static_tier_2,
         CASE WHEN m.level = 6 THEN tr.tier_3 END AS static_tier_3,
         CASE
           WHEN lower(rtrim(m.provider_type)) = 'smartshopper' AND lower(rtrim(m.show_incentives)) = 'false'
                AND tr.plan_id IS NULL THEN 1
           WHEN lower(rtrim(m.provider_type)) = 'smartshopper' AND lower(rtrim(m.show_incentives)) = 'true'
                AND ((m.level = 6 AND tr.plan_id IS NOT NULL) OR m.level IN (1, 2, 5)) THEN 2
           WHEN lower(rtrim(m.provider_type)) = 'dynamic' AND lower(rtrim(m.show_incentives)) = 'true'
                AND coalesce(m.minimum_incentive_amount <> 0, false)
                AND coalesce(m.maximum_incentive_amount <> 0, false)
                AND coalesce(m.percentage_of_savings <> 0, false)
                AND tr.plan_id IS NULL THEN 3
           ELSE 0 END AS program_type
  FROM matrix m
  LEFT JOIN tier_rows tr ON m.level = 6 AND tr.plan_id = m.entity_id AND tr.procedure_id = m.procedure_id
),
