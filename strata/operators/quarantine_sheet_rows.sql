WITH
-- include: _proposals
-- include: _pkey
-- include: _quarantine
done AS (SELECT 1)
SELECT sheet_id, line_no, reason IS NULL AS accepted, reason FROM quarantine_rows
