WITH pooled AS (
    SELECT
        *,
        CASE WHEN pool_product || platform || instance_series IS NOT NULL THEN
            coalesce(sum(unblended_cost) OVER pool, 0)
            / nullif(sum(instance_usage) FILTER (resource_id IS NOT NULL) OVER pool, 0)
        END AS pool_rate
    FROM current_charges
    WINDOW pool AS (PARTITION BY source_month, pool_product, platform, instance_series)
)
SELECT
    line_id,
    source_month,
    pool_rate,
    CASE
        WHEN pool_rate IS NULL THEN unblended_cost
        WHEN resource_id IS NULL THEN 0
        ELSE instance_usage * pool_rate
    END AS adjusted_cost
FROM pooled
