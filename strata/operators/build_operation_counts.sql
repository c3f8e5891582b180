SELECT b.build_id,
       count(d.detail_id) FILTER (WHERE d.operation_id = 2) AS inserts,
       count(d.detail_id) FILTER (WHERE d.operation_id = 1) AS updates,
       count(d.detail_id) FILTER (WHERE d.operation_id = 3) AS deletes,
       count(d.detail_id) AS total
FROM (SELECT DISTINCT build_id FROM change_builds) b
LEFT JOIN build_changes d ON d.build_id = b.build_id
GROUP BY b.build_id
