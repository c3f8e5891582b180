WITH
-- include: _largest
done AS (SELECT 1)
SELECT amount_id,
       CASE WHEN modified_reason IS NOT NULL AND k.ticket IS NOT NULL THEN modified_reason || '; ' || k.ticket
            ELSE coalesce(modified_reason, k.ticket) END AS reason_new
FROM tier_amounts
LEFT JOIN (SELECT ticket FROM change_builds WHERE build_id = (SELECT build_id FROM largest)) k ON true
