WITH sources AS (
    SELECT
        source_month, linked_account_id, fill_source,
        count(*) AS line_count,
        count(DISTINCT resource_id) AS resource_count,
        coalesce(sum(unblended_cost), 0) AS unblended_cost
    FROM traced_charges
    GROUP BY ALL
)
SELECT
    *,
    unblended_cost / nullif(sum(unblended_cost) OVER (PARTITION BY source_month, linked_account_id), 0) AS cost_share
FROM sources
