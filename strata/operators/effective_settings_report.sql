WITH
-- include: _report
done AS (SELECT 1)
SELECT level, entity_id, procedure_id, show_incentives, provider_type, minimum_incentive_amount,
       maximum_incentive_amount, percentage_of_savings, static_tier_1, static_tier_2, static_tier_3,
       program_type
FROM report
