SELECT sheet_id, line_no, count(*) AS copies
FROM sheet_rows
GROUP BY sheet_id, line_no, hierarchy, client_name, plan_name, treatment_code, treatment_category, treatment_name, note, di_savings, di_max_incentive, di_min_incentive, static_tier_1, static_tier_2, static_tier_3, incentive_type, modify_type, ticket
HAVING count(*) > 1
