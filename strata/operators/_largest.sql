-- The build with the most change rows, smallest id on ties.
largest AS (
  SELECT build_id FROM build_changes GROUP BY build_id ORDER BY count(*) DESC, build_id LIMIT 1
),
