WITH pools AS (
    SELECT
        source_month, pool_product AS product_name, platform, instance_series,
        coalesce(sum(unblended_cost) FILTER (resource_id IS NOT NULL), 0) AS usage_cost,
        coalesce(sum(unblended_cost) FILTER (resource_id IS NULL), 0) AS fee_cost,
        coalesce(sum(instance_usage) FILTER (resource_id IS NOT NULL), 0) AS usage_units,
        coalesce(sum(instance_usage) FILTER (resource_id IS NOT NULL AND reserved_instance = 'Y'), 0) AS reserved_units
    FROM current_charges
    WHERE pool_product || platform || instance_series IS NOT NULL
    GROUP BY ALL
)
SELECT *, (usage_cost + fee_cost) / nullif(usage_units, 0) AS pool_rate, usage_units = 0 AND fee_cost <> 0 AS stranded
FROM pools
