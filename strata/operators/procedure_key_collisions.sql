WITH
-- include: _pkey
row_keys AS (
  SELECT DISTINCT sheet_id, line_no,
    CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+')
         THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS procedure_id
  FROM sheet_rows WHERE modify_type IS NOT NULL
),
offer_keys AS (
  SELECT CASE WHEN regexp_full_match(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END, '[0-9]+')
         THEN TRY_CAST(CASE WHEN length(trim(treatment_code)) = 5 THEN '9' || trim(treatment_code) ELSE trim(treatment_code) END AS BIGINT) END AS procedure_id
  FROM treatment_offers
)
SELECT s.procedure_id, s.codes,
       (SELECT count(*) FROM offer_keys o WHERE o.procedure_id = s.procedure_id) AS n_offers,
       (SELECT count(*) FROM row_keys r WHERE r.procedure_id = s.procedure_id) AS n_sheet_rows
FROM shared_keys s
