WITH
-- include: _proposals
done AS (SELECT 1)
SELECT sheet_id, line_no, d_show_incentives, d_provider_type, d_percentage_of_savings, d_maximum_incentive_amount, d_minimum_incentive_amount, d_static_tier_1, d_static_tier_2, d_static_tier_3, is_bad FROM derived
