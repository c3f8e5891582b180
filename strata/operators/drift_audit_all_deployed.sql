WITH
-- include: _live
done AS (SELECT 1)
SELECT b.build_id, count(l.detail_id) AS total,
       count(l.detail_id) FILTER (WHERE l.live IS DISTINCT FROM l.value_new) AS drifted,
       count(l.detail_id) FILTER (WHERE l.live IS DISTINCT FROM l.value_new) = 0 AS can_roll_back
FROM change_builds b LEFT JOIN live l ON l.build_id = b.build_id
WHERE b.is_deployed GROUP BY b.build_id
