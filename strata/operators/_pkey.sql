-- Procedure keys of catalog codes and the keys shared by two codes.
cat_keys AS (
  SELECT treatment_code, trim(treatment_code) AS code_trimmed,
         CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+')
              THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS procedure_id
  FROM treatment_catalog
),
shared_keys AS (
  SELECT procedure_id, list_sort(list(DISTINCT code_trimmed)) AS codes FROM cat_keys
  WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(DISTINCT code_trimmed) > 1
),
