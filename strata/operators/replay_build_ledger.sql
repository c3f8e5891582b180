WITH
-- include: _resolved
last AS (
  SELECT level, entity_id, procedure_id, setting_id, build_id AS last_build_id, value_new AS last_value
  FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.level, d.entity_id, d.procedure_id, d.setting_id
                                   ORDER BY b.date_last_deployed DESC NULLS LAST, d.build_id DESC,
                                            d.detail_id DESC) AS rn
    FROM build_changes d JOIN change_builds b ON b.build_id = d.build_id
    WHERE b.is_deployed AND d.setting_id BETWEEN 1 AND 5) x
  WHERE rn = 1
)
SELECT * FROM (
  SELECT coalesce(r.level, l.level) AS level, coalesce(r.entity_id, l.entity_id) AS entity_id,
         coalesce(r.procedure_id, l.procedure_id) AS procedure_id, coalesce(r.setting_id, l.setting_id) AS setting_id,
         CASE WHEN l.last_build_id IS NOT NULL THEN l.last_value ELSE r.setting_value END AS setting_value,
         l.last_build_id
  FROM resolved r FULL OUTER JOIN last l ON r.level = l.level AND r.entity_id = l.entity_id
       AND r.procedure_id IS NOT DISTINCT FROM l.procedure_id AND r.setting_id = l.setting_id) x
WHERE setting_value IS NOT NULL
