-- Stored overrides resolved to one row per key: latest date, then greatest value.
resolved AS (
  SELECT level, entity_id, procedure_id, setting_id, setting_value, modified_reason FROM (
    SELECT *, row_number() OVER (
      PARTITION BY level, entity_id, procedure_id, setting_id
      ORDER BY date_modified DESC, setting_value DESC NULLS LAST) AS rn
    FROM setting_overrides) r
  WHERE rn = 1
),
