-- The largest build's rows with names, ticket, external id and treatment code.
-- include: _largest
codes AS (
  SELECT pk, min(code) AS treatment_code FROM (
    SELECT CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+') THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS pk, trim(treatment_code) AS code FROM treatment_catalog) c
  WHERE pk IS NOT NULL GROUP BY pk
),
detail AS (
  SELECT d.*, s.setting_name, s.setting_group, b.ticket, c.external_client_id, k.treatment_code
  FROM build_changes d
  LEFT JOIN setting_catalog s ON s.setting_id = d.setting_id
  LEFT JOIN change_builds b ON b.build_id = d.build_id
  LEFT JOIN benefit_plans p ON d.level IN (2, 6) AND p.plan_id = d.entity_id
  LEFT JOIN client_accounts c ON c.client_id = CASE WHEN d.level IN (2, 6) THEN p.client_id
                                                   WHEN d.level IN (1, 5) THEN d.entity_id END
  LEFT JOIN codes k ON k.pk = d.procedure_id
  WHERE d.build_id = (SELECT build_id FROM largest)
),
