SELECT * FROM (
  SELECT a.amount_id,
    CASE WHEN t.tier_id IS NULL THEN 'missing tier' WHEN NOT a.is_active THEN 'inactive amount'
         WHEN NOT t.is_active THEN 'inactive tier' WHEN p.plan_id IS NULL THEN 'missing plan'
         WHEN NOT p.is_active THEN 'inactive plan' WHEN NOT coalesce(c.is_active, false) THEN 'inactive client' END AS reason
  FROM tier_amounts a LEFT JOIN plan_tiers t ON t.tier_id = a.tier_id
  LEFT JOIN benefit_plans p ON p.plan_id = t.plan_id LEFT JOIN client_accounts c ON c.client_id = p.client_id) x
WHERE reason IS NOT NULL
