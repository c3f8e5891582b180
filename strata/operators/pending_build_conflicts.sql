WITH
held AS (
  SELECT build_id, level, entity_id, procedure_id, setting_id, value_new
  FROM release_changes JOIN release_builds USING (build_id) WHERE NOT is_deployed
  QUALIFY row_number() OVER (PARTITION BY build_id, level, entity_id, procedure_id, setting_id
                             ORDER BY detail_id DESC) = 1
)
SELECT a.build_id, b.build_id, count(*), count(*) FILTER (a.value_new IS DISTINCT FROM b.value_new)
FROM held a JOIN held b ON a.build_id < b.build_id AND a.level = b.level
  AND a.entity_id = b.entity_id AND a.procedure_id IS NOT DISTINCT FROM b.procedure_id
  AND a.setting_id = b.setting_id
GROUP BY a.build_id, b.build_id
