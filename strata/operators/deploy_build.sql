WITH
subject AS (
  SELECT b.build_id AS b FROM release_builds b LEFT JOIN release_changes c USING (build_id)
  WHERE NOT b.is_deployed GROUP BY b.build_id ORDER BY count(c.detail_id) DESC, b.build_id LIMIT 1
),
plan_detail AS (
  SELECT detail_id, level, entity_id, procedure_id, setting_id, value_new, value_old
  FROM release_changes WHERE build_id = (SELECT b FROM subject)
),
-- include: _apply
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, setting_id, setting_value FROM next_overrides
