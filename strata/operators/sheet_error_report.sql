WITH
-- include: _flags
done AS (SELECT 1)
SELECT sheet_id, line_no, error_type FROM errors ORDER BY sheet_id, line_no, error_type
