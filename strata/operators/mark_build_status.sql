WITH p AS (SELECT min(build_id) AS b FROM change_builds WHERE NOT is_deployed)
SELECT build_id, CASE WHEN build_id = (SELECT b FROM p) THEN true ELSE is_deployed END AS is_deployed,
       CASE WHEN build_id = (SELECT b FROM p) THEN TIMESTAMP '2027-01-01 00:00:00' ELSE date_last_deployed END AS date_last_deployed,
       date_last_rolled_back
FROM change_builds
