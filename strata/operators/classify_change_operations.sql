SELECT detail_id,
       CASE WHEN value_new IS NULL THEN 'delete' WHEN value_old IS NULL THEN 'insert' ELSE 'update' END AS operation,
       coalesce(CASE WHEN value_new IS NULL THEN 3 WHEN value_old IS NULL THEN 2 ELSE 1 END = operation_id, false) AS matches_stored
FROM build_changes
