SELECT sheet_id, line_no,
       row_number() OVER (PARTITION BY sheet_id ORDER BY line_no NULLS LAST, hierarchy, client_name,
         plan_name, treatment_code, treatment_category, treatment_name, note, di_savings,
         di_max_incentive, di_min_incentive, static_tier_1, static_tier_2, static_tier_3,
         incentive_type, modify_type, ticket) AS row_number,
       hierarchy, client_name, plan_name, treatment_code, treatment_category, treatment_name, note,
       di_savings, di_max_incentive, di_min_incentive, static_tier_1, static_tier_2, static_tier_3,
       incentive_type, modify_type, ticket
FROM sheet_rows
