WITH
-- include: _import
lines AS (
  SELECT m.sheet_id, m.line_no, m.entity_id, m.procedure_id, m.setting_id, m.value_new
  FROM melted_raw m ANTI JOIN rejected_lines r ON r.sheet_id = m.sheet_id AND r.line_no = m.line_no
  WHERE m.level = 6 AND m.setting_id BETWEEN 6 AND 8 AND m.value_new IS NOT NULL
    AND m.sheet_id IN (SELECT sheet_id FROM complete)
)
SELECT sheet_id, min(line_no), entity_id, procedure_id, setting_id, value_new
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM plan_tiers p WHERE p.is_active AND p.plan_id = l.entity_id
                  AND p.tier_number = l.setting_id - 5)
GROUP BY ALL
