SELECT t.plan_id, a.procedure_id,
       max(CASE WHEN t.tier_number = 1 THEN a.amount END) AS tier_1,
       max(CASE WHEN t.tier_number = 2 THEN a.amount END) AS tier_2,
       max(CASE WHEN t.tier_number = 3 THEN a.amount END) AS tier_3
FROM tier_amounts a JOIN plan_tiers t ON t.tier_id = a.tier_id
JOIN benefit_plans p ON p.plan_id = t.plan_id JOIN client_accounts c ON c.client_id = p.client_id
WHERE a.is_active AND t.is_active AND t.tier_number IN (1, 2, 3) AND p.is_active AND c.is_active
GROUP BY t.plan_id, a.procedure_id
