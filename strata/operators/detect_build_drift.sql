WITH
-- include: _largest
-- include: _live
done AS (SELECT 1)
SELECT l.detail_id, l.level, l.entity_id, l.procedure_id, l.setting_id,
       CASE WHEN b.is_deployed THEN l.value_new ELSE l.value_old END AS expected, l.live
FROM live l LEFT JOIN change_builds b ON b.build_id = l.build_id
WHERE l.build_id = (SELECT build_id FROM largest)
  AND l.live IS DISTINCT FROM (CASE WHEN b.is_deployed THEN l.value_new ELSE l.value_old END)
