WITH
-- include: _report
done AS (SELECT 1)
SELECT level, program_type, count(*) AS n_scopes FROM report GROUP BY level, program_type
