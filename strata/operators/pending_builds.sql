SELECT b.build_id, b.build_name,
       CASE WHEN b.date_last_rolled_back IS NOT NULL THEN 'rolled back' ELSE 'new' END AS state,
       (SELECT count(*) FROM build_changes d WHERE d.build_id = b.build_id) AS n_rows, b.date_added
FROM change_builds b WHERE NOT b.is_deployed
