WITH
-- include: _largest
plan_detail AS (
  SELECT detail_id, level, entity_id, procedure_id, setting_id, value_new, value_old
  FROM build_changes WHERE build_id = (SELECT build_id FROM largest)
),
-- include: _resolved
cfg_changes AS (
  SELECT level, entity_id, procedure_id, setting_id, value_new FROM (
    SELECT *, row_number() OVER (PARTITION BY level, entity_id, procedure_id, setting_id
                                 ORDER BY detail_id DESC) AS rn
    FROM plan_detail WHERE setting_id BETWEEN 1 AND 5) x
  WHERE rn = 1
),
ticket AS (SELECT ticket FROM change_builds WHERE build_id = (SELECT build_id FROM largest))
SELECT o.level, o.entity_id, o.procedure_id, o.setting_id, o.setting_value, o.modified_reason
FROM setting_overrides o
WHERE NOT EXISTS (SELECT 1 FROM cfg_changes c WHERE c.level = o.level AND c.entity_id = o.entity_id
                  AND c.procedure_id IS NOT DISTINCT FROM o.procedure_id AND c.setting_id = o.setting_id)
UNION ALL
SELECT c.level, c.entity_id, c.procedure_id, c.setting_id, c.value_new,
       CASE WHEN r.modified_reason IS NOT NULL AND (SELECT ticket FROM ticket) IS NOT NULL
            THEN r.modified_reason || '; ' || (SELECT ticket FROM ticket)
            ELSE coalesce(r.modified_reason, (SELECT ticket FROM ticket)) END
FROM cfg_changes c
LEFT JOIN resolved r ON r.level = c.level AND r.entity_id = c.entity_id
     AND r.procedure_id IS NOT DISTINCT FROM c.procedure_id AND r.setting_id = c.setting_id
WHERE c.value_new IS NOT NULL
