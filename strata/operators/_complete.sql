-- Uploads whose header holds every required column (case and trailing spaces ignored).
req_names(spelling) AS (VALUES ('hierarchy'), ('client name'), ('plan name'), ('treatment code'),
  ('treatment category'), ('treatment name'), ('note'), ('di savings'), ('di max incentive'),
  ('di min incentive'), ('static tier 1'), ('static tier 2'), ('static tier 3'),
  ('incentive type'), ('modify type'), ('ticket')),
complete AS (
  SELECT u.sheet_id FROM sheet_uploads u
  WHERE NOT EXISTS (SELECT 1 FROM req_names r
                    WHERE NOT list_contains(list_transform(u.column_names, lambda x: lower(rtrim(x))), r.spelling))
),
