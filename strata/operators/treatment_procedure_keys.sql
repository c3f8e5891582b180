WITH
-- include: _pkey
done AS (SELECT 1)
SELECT c.treatment_code, c.code_trimmed, c.procedure_id,
       CASE WHEN c.procedure_id IS NULL THEN 'no key'
            WHEN s.procedure_id IS NOT NULL THEN 'collision' ELSE 'ok' END AS status
FROM cat_keys c LEFT JOIN shared_keys s ON s.procedure_id = c.procedure_id
