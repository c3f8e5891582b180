WITH
-- include: _tier_actions
touch AS (
  SELECT tier_id, procedure_id, arg_max(action, detail_id) AS action, arg_max(amount_new, detail_id) AS amount_new
  FROM actions2 WHERE action IN ('update', 'delete') GROUP BY tier_id, procedure_id
),
ticket AS (SELECT ticket FROM change_builds WHERE build_id = (SELECT build_id FROM largest))
SELECT a.tier_id, a.procedure_id,
       CASE WHEN t.action = 'update' THEN t.amount_new ELSE a.amount END AS amount,
       a.nominal_amount, a.is_active,
       CASE WHEN t.action = 'update' THEN
         CASE WHEN a.modified_reason IS NOT NULL AND (SELECT ticket FROM ticket) IS NOT NULL
              THEN a.modified_reason || '; ' || (SELECT ticket FROM ticket)
              ELSE coalesce(a.modified_reason, (SELECT ticket FROM ticket)) END
         ELSE a.modified_reason END AS modified_reason
FROM tier_amounts a
LEFT JOIN touch t ON a.is_active AND t.tier_id = a.tier_id AND t.procedure_id = a.procedure_id
WHERE t.action IS NULL OR t.action <> 'delete'
UNION ALL
SELECT tier_id, procedure_id, arg_max(amount_new, detail_id), CAST(0 AS DECIMAL(18,2)), true, (SELECT ticket FROM ticket)
FROM actions2 WHERE action = 'insert' GROUP BY tier_id, procedure_id
