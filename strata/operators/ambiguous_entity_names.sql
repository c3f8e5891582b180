SELECT 'client' AS kind, CAST(NULL AS BIGINT) AS client_id, lower(rtrim(client_name)) AS name_norm,
       count(*) AS n_entities
FROM client_accounts WHERE is_active GROUP BY lower(rtrim(client_name)) HAVING count(*) >= 2
UNION ALL
SELECT 'plan', p.client_id, lower(rtrim(p.plan_name)), count(*)
FROM benefit_plans p JOIN client_accounts c ON c.client_id = p.client_id
WHERE p.is_active AND c.is_active
GROUP BY p.client_id, lower(rtrim(p.plan_name)) HAVING count(*) >= 2
