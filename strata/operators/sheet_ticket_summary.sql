WITH
-- include: _flags
done AS (SELECT 1)
SELECT trim(ticket) AS ticket, count(DISTINCT sheet_id) AS n_sheets, count(*) AS kept_rows,
       count(*) FILTER (WHERE NOT (v01 AND v02 AND v03 AND v04 AND v05 AND v06 AND v07 AND v08
                                   AND v09 AND v10 AND v11 AND v12 AND v13 AND v14)) AS failing_rows
FROM flags GROUP BY trim(ticket)
