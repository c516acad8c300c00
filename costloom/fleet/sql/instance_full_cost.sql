WITH lines AS (
    SELECT c.*, linked_account_id AS account_id, adjusted_cost, volume.instance_id AS attached_to
    FROM current_charges AS c
    JOIN amortize_pool_cost USING (line_id)
    LEFT JOIN flatten_volumes AS volume ON volume.volume_id = resource_id AND volume.account_id = linked_account_id
),
links AS (
    SELECT
        *,
        unnest([resource_id, attached_to, parent_id]) AS instance_id,
        unnest(['own', 'volume', 'monitoring']) AS kind
    FROM lines
)
SELECT
    account_id, instance_id, source_month,
    count(DISTINCT line_id) AS line_count,
    coalesce(sum(adjusted_cost) FILTER (kind = 'own'), 0) AS own_cost,
    coalesce(sum(adjusted_cost) FILTER (kind = 'volume'), 0) AS volume_cost,
    coalesce(sum(adjusted_cost) FILTER (kind = 'monitoring'), 0) AS monitoring_cost
FROM links
SEMI JOIN instance_platforms USING (account_id, instance_id)
GROUP BY ALL
