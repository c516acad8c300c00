WITH billed AS (
    SELECT
        linked_account_id AS account_id,
        resource_id AS instance_id,
        arg_max(usage_type[strpos(usage_type, ':') + 1:], line_id) AS billed_type,
        coalesce(sum(unblended_cost), 0) AS billed_cost
    FROM current_charges
    WHERE is_instance_hour
        AND linked_account_id || resource_id IS NOT NULL
        AND source_month = (SELECT max(source_month) FROM normalize_bill)
    GROUP BY ALL
)
SELECT
    account_id,
    instance_id,
    CASE
        WHEN platform IS NULL THEN 'unlisted'
        WHEN billed_type IS NULL THEN if(state_name = 'running', 'unbilled', NULL)
        WHEN instance_type IS DISTINCT FROM billed_type THEN 'type_differs'
    END AS finding,
    billed_type, instance_type AS listed_type, state_name, billed_cost
FROM billed
FULL JOIN instance_platforms USING (account_id, instance_id)
WHERE finding IS NOT NULL
