WITH h AS (
  SELECT build_id, count(*) AS n_headers, any_value(is_deployed) AS is_deployed,
         any_value(date_last_deployed) AS dep, any_value(date_last_rolled_back) AS rb
  FROM change_builds GROUP BY build_id
),
n AS (SELECT build_id, count(*) AS n_rows FROM build_changes GROUP BY build_id),
j AS (
  SELECT coalesce(h.build_id, n.build_id) AS build_id, h.n_headers, h.is_deployed, h.dep, h.rb, n.n_rows
  FROM h FULL OUTER JOIN n ON h.build_id = n.build_id
)
SELECT build_id, problem FROM (
  SELECT build_id,
    CASE WHEN n_headers IS NULL THEN 'orphan detail'
         WHEN n_headers > 1 THEN 'repeated header'
         WHEN is_deployed AND dep IS NULL THEN 'deployed without date'
         WHEN rb IS NOT NULL AND (dep IS NULL OR rb < dep) THEN 'rolled back before deploy'
         WHEN is_deployed AND rb IS NOT NULL AND rb > dep THEN 'deployed flag after rollback'
         WHEN n_rows IS NULL THEN 'empty build' END AS problem
  FROM j) x
WHERE problem IS NOT NULL
