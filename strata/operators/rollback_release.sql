-- One change row for each key: back from its newest value to the one before the release.
WITH
covered AS (
  SELECT c.*, lag(c.value_new) OVER w AS before, row_number() OVER w AS nth
  FROM release_changes c JOIN release_builds b USING (build_id)
  WHERE b.is_deployed AND b.date_last_deployed >= TIMESTAMP '2026-07-01'
  WINDOW w AS (PARTITION BY c.level, c.entity_id, c.procedure_id, c.setting_id
               ORDER BY b.date_last_deployed, c.build_id, c.detail_id)
),
plan_detail AS (
  SELECT o.detail_id, level, entity_id, procedure_id, setting_id, o.value_old AS value_new,
         -- A broken chain expects a value that no key holds.
         CASE WHEN broken THEN 'changes do not follow' ELSE n.value_new END AS value_old
  FROM (SELECT *, bool_or(nth > 1 AND value_old IS DISTINCT FROM before) OVER k AS broken,
               max(nth) OVER k AS last FROM covered
        WINDOW k AS (PARTITION BY level, entity_id, procedure_id, setting_id)) o
  JOIN (SELECT detail_id AS newest, value_new, level AS l, entity_id AS e, procedure_id AS p,
               setting_id AS s, nth AS m FROM covered) n
    ON n.l = level AND n.e = entity_id AND n.p IS NOT DISTINCT FROM procedure_id
       AND n.s = setting_id AND n.m = o.last
  WHERE o.nth = 1
),
-- include: _apply
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, setting_id, setting_value FROM next_overrides
