WITH
-- include: _detail
done AS (SELECT 1)
SELECT level, entity_id, CAST(row_number() OVER (PARTITION BY level, entity_id ORDER BY treatment_code NULLS FIRST, setting_group, setting_name, detail_id) AS INTEGER) AS seq, CASE WHEN level IN (1, 5) THEN external_client_id WHEN level IN (2, 6) THEN CAST(entity_id AS VARCHAR) END AS target_id, treatment_code, setting_name, value_new AS value, ticket FROM detail WHERE setting_id BETWEEN 1 AND 5
