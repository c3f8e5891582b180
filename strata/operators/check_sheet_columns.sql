WITH req(pos, spelling) AS (VALUES
  (1, 'Hierarchy'), (2, 'Client Name'), (3, 'Plan Name'), (4, 'Treatment Code'),
  (5, 'Treatment Category'), (6, 'Treatment Name'), (7, 'Note'), (8, 'DI Savings'),
  (9, 'DI Max Incentive'), (10, 'DI Min Incentive'), (11, 'Static Tier 1'),
  (12, 'Static Tier 2'), (13, 'Static Tier 3'), (14, 'Incentive Type'), (15, 'Modify Type'),
  (16, 'Ticket')),
hdr AS (
  SELECT sheet_id, lower(rtrim(name)) AS k, arg_min(name, pos) AS given FROM (
    SELECT sheet_id, unnest(column_names) AS name, generate_subscripts(column_names, 1) AS pos
    FROM sheet_uploads) h
  WHERE name IS NOT NULL GROUP BY sheet_id, lower(rtrim(name))
),
want AS (
  SELECT u.sheet_id, lower(r.spelling) AS k, r.spelling FROM sheet_uploads u CROSS JOIN req r
)
SELECT coalesce(h.sheet_id, w.sheet_id) AS sheet_id, coalesce(w.spelling, h.given) AS column_name,
       CASE WHEN h.k IS NOT NULL AND w.k IS NOT NULL THEN 'match'
            WHEN w.k IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
FROM hdr h FULL OUTER JOIN want w ON h.sheet_id = w.sheet_id AND h.k = w.k
