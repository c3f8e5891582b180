WITH
-- include: _detail
done AS (SELECT 1)
SELECT detail_id, level, entity_id, procedure_id, setting_name, setting_group, value_new, value_old, ticket, external_client_id, treatment_code FROM detail
