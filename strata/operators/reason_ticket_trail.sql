WITH o AS (SELECT row_number() OVER () AS rid, modified_reason FROM setting_overrides),
op AS (SELECT DISTINCT rid, trim(unnest(string_split(modified_reason, ';'))) AS ticket FROM o),
ap AS (SELECT DISTINCT amount_id, trim(unnest(string_split(modified_reason, ';'))) AS ticket FROM tier_amounts)
SELECT 'override' AS source, ticket, count(*) AS n_rows FROM op WHERE ticket <> '' GROUP BY ticket
UNION ALL
SELECT 'amount', ticket, count(*) FROM ap WHERE ticket <> '' GROUP BY ticket
