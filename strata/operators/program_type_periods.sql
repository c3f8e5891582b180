WITH
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
          FROM (SELECT DISTINCT snapshot_date FROM report_snapshots)),
days AS (SELECT level, entity_id, procedure_id, snapshot_date, n, max(program_type) AS program_type
         FROM report_snapshots JOIN dates USING (snapshot_date) GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(program_type) OVER w = program_type THEN 0
            ELSE 1 END AS starts
  FROM days WINDOW w AS (PARTITION BY level, entity_id, procedure_id ORDER BY n)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY level, entity_id, procedure_id ORDER BY n) AS period
  FROM marked
)
SELECT level, entity_id, procedure_id, min(snapshot_date) AS valid_from,
       max(snapshot_date) AS valid_to, any_value(program_type), count(*),
       max(n) = (SELECT max(n) FROM dates)
FROM numbered GROUP BY level, entity_id, procedure_id, period
