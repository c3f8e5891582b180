SELECT CAST(NULL AS INTEGER) AS level, CAST(NULL AS BIGINT) AS entity_id,
       CAST(NULL AS BIGINT) AS procedure_id, CAST(NULL AS INTEGER) AS setting_id,
       CAST(NULL AS VARCHAR) AS value_new, CAST(NULL AS VARCHAR) AS value_old
WHERE false
