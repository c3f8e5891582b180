WITH
-- include: _effective
done AS (SELECT 1)
SELECT level, setting_id, source_level, count(*) AS n_scopes
FROM effective GROUP BY level, setting_id, source_level
