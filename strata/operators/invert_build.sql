WITH
-- include: _largest
done AS (SELECT 1)
SELECT detail_id, value_old AS value_new, value_new AS value_old,
       CASE WHEN value_old IS NULL THEN 'delete' WHEN value_new IS NULL THEN 'insert' ELSE 'update' END AS operation
FROM build_changes WHERE build_id = (SELECT build_id FROM largest)
