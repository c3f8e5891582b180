SELECT d.level, d.entity_id, d.procedure_id, d.setting_id,
       CAST(row_number() OVER (PARTITION BY d.level, d.entity_id, d.procedure_id, d.setting_id
                               ORDER BY b.date_last_deployed, d.build_id, d.detail_id) AS INTEGER) AS change_no,
       d.build_id, b.date_last_deployed AS at, d.value_old, d.value_new
FROM build_changes d JOIN change_builds b ON b.build_id = d.build_id
WHERE b.date_last_deployed IS NOT NULL
