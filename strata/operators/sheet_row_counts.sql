SELECT sheet_id, count(*) AS total_rows, count(*) FILTER (WHERE modify_type IS NULL) AS empty_rows,
       count(*) - count(*) FILTER (WHERE modify_type IS NULL) AS kept_rows
FROM sheet_rows GROUP BY sheet_id
