-- What each table would hold of each delivery's bill if that bill were published.
WITH pooled AS (
    SELECT
        *,
        CASE WHEN pool_product || platform || instance_series IS NOT NULL THEN
            coalesce(sum(unblended_cost) OVER pool, 0)
            / nullif(sum(instance_usage) FILTER (resource_id IS NOT NULL) OVER pool, 0)
        END AS rate
    FROM classified_charges
    WINDOW pool AS (PARTITION BY delivery_id, pool_product, platform, instance_series)
),
totals AS (
    SELECT
        source_month, linked_account_id, delivery_id, status,
        count(*) AS line_count,
        coalesce(sum(unblended_cost), 0) AS unblended_cost,
        coalesce(sum(
            CASE WHEN rate IS NULL THEN unblended_cost WHEN resource_id IS NOT NULL THEN instance_usage * rate END
        ), 0) AS adjusted_cost
    FROM pooled
    JOIN resolve_month_version USING (delivery_id, source_month)
    GROUP BY ALL
)
SELECT 'history' AS table_name, * FROM totals
UNION ALL
SELECT 'estimate', * FROM totals WHERE status = 'estimated'
