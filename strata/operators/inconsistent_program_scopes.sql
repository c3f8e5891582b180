WITH
-- include: _report
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, client_id, provider_type, show_incentives
FROM report WHERE program_type = 0
