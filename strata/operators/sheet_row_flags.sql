WITH
-- include: _flags
done AS (SELECT 1)
SELECT sheet_id, line_no, v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14
FROM flags
