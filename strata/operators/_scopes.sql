-- Live scopes and resolved overrides, shared by the report statements.
live_clients AS (
  SELECT client_id FROM client_accounts WHERE is_active
),
live_plans AS (
  SELECT plan_id, client_id FROM benefit_plans
  WHERE is_active AND client_id IN (SELECT client_id FROM live_clients)
),
l1_clients AS (
  SELECT client_id FROM live_clients WHERE client_id IN (SELECT client_id FROM live_plans)
),
offer_keys AS (
  SELECT owner_level, owner_id, is_active,
         CASE WHEN regexp_full_match(
                CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code)
                     ELSE trim(treatment_code) END, '[0-9]+')
              THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code)
                                 ELSE trim(treatment_code) END AS BIGINT) END AS procedure_id
  FROM treatment_offers
),
client_offers AS (
  SELECT DISTINCT owner_id AS client_id, procedure_id FROM offer_keys
  WHERE owner_level = 1 AND is_active AND procedure_id IS NOT NULL
),
scopes AS (
  SELECT 1 AS level, client_id AS entity_id, CAST(NULL AS BIGINT) AS procedure_id,
         client_id, CAST(NULL AS BIGINT) AS plan_id FROM l1_clients
  UNION ALL
  SELECT 2, plan_id, NULL, client_id, plan_id FROM live_plans
  UNION ALL
  SELECT 5, client_id, procedure_id, client_id, NULL FROM client_offers
  WHERE client_id IN (SELECT client_id FROM l1_clients)
  UNION ALL
  SELECT 6, plan_id, procedure_id, client_id, plan_id FROM (
    SELECT p.plan_id, p.client_id, c.procedure_id
    FROM live_plans p JOIN client_offers c ON c.client_id = p.client_id
    UNION
    SELECT p.plan_id, p.client_id, o.procedure_id
    FROM live_plans p JOIN offer_keys o ON o.owner_level = 2 AND o.owner_id = p.plan_id
    WHERE o.procedure_id IS NOT NULL
  ) six
),
-- include: _resolved
