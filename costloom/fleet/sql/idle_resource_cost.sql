WITH items(idle_kind, account_id, item_id, billed_as) AS (
    SELECT 'unattached_volume', account_id, volume_id, 'id ' || volume_id FROM unattached_volumes
    UNION
    SELECT 'stopped_volume', account_id, volume_id, 'id ' || volume_id
    FROM flatten_volumes
    JOIN instance_platforms USING (account_id, instance_id)
    WHERE state_name = 'stopped'
    UNION
    SELECT 'idle_address', account_id, public_ip, 'id ' || allocation_id FROM address_listing WHERE instance_id IS NULL
    UNION
    SELECT 'empty_balancer', account_id, balancer_name, 'balancer ' || balancer_name
    FROM balancer_listing
    ANTI JOIN flatten_load_balancers USING (account_id, balancer_name)
),
lines AS (
    SELECT
        linked_account_id AS account_id,
        unblended_cost,
        source_month = (SELECT max(source_month) FROM normalize_bill) AS is_latest,
        unnest(['id ' || resource_id] || [
            'balancer ' || name FOR name IN regexp_extract_all(resource_id, '(?s):loadbalancer/(.*)', 1)
        ]) AS billed_as
    FROM normalize_bill
)
SELECT
    idle_kind, account_id, item_id,
    coalesce(sum(unblended_cost) FILTER (is_latest), 0) AS latest_cost,
    coalesce(sum(unblended_cost), 0) AS all_cost
FROM items
LEFT JOIN lines USING (account_id, billed_as)
GROUP BY ALL
