WITH live AS (
  SELECT p.plan_id FROM benefit_plans p JOIN client_accounts c ON c.client_id = p.client_id
  WHERE p.is_active AND c.is_active
),
n AS (
  SELECT l.plan_id,
    count(t.tier_id) FILTER (WHERE t.tier_number = 1) AS n1,
    count(t.tier_id) FILTER (WHERE t.tier_number = 2) AS n2,
    count(t.tier_id) FILTER (WHERE t.tier_number = 3) AS n3
  FROM live l LEFT JOIN plan_tiers t ON t.plan_id = l.plan_id AND t.is_active
  GROUP BY l.plan_id
)
SELECT plan_id,
  list_filter([CASE WHEN n1 = 0 THEN 1 END, CASE WHEN n2 = 0 THEN 2 END, CASE WHEN n3 = 0 THEN 3 END], lambda x: x IS NOT NULL) AS missing,
  list_filter([CASE WHEN n1 >= 2 THEN 1 END, CASE WHEN n2 >= 2 THEN 2 END, CASE WHEN n3 >= 2 THEN 3 END], lambda x: x IS NOT NULL) AS duplicated
FROM n WHERE n1 = 0 OR n2 = 0 OR n3 = 0
