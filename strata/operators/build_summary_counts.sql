WITH
-- include: _largest
done AS (SELECT 1)
SELECT CASE d.level WHEN 1 THEN 'client' WHEN 2 THEN 'plan' WHEN 5 THEN 'treatment_client'
                    WHEN 6 THEN 'treatment_plan' ELSE CAST(d.level AS VARCHAR) END AS level_name,
       d.entity_id, d.entity_name, c.category_code, c.treatment_code, c.treatment_name, count(*) AS count
FROM build_changes d
LEFT JOIN (SELECT *, CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+') THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS pk FROM treatment_catalog) c ON c.pk = d.procedure_id
WHERE d.build_id = (SELECT build_id FROM largest)
GROUP BY ALL
