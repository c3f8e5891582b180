WITH
subject AS (
  SELECT build_id AS b FROM change_builds WHERE is_deployed
  ORDER BY date_last_deployed DESC NULLS LAST, build_id DESC LIMIT 1
),
plan_detail AS (
  SELECT detail_id, level, entity_id, procedure_id, setting_id, value_old AS value_new,
         value_new AS value_old
  FROM build_changes WHERE build_id = (SELECT b FROM subject)
),
-- include: _apply
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, setting_id, setting_value FROM next_overrides
