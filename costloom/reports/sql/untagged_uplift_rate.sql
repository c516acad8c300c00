WITH months AS (
    SELECT
        source_month,
        sum(unblended_cost) AS cost,
        coalesce(sum(unblended_cost) FILTER (tag_project IS NULL), 0) AS untagged,
        coalesce(sum(unblended_cost) FILTER (project IS NULL), 0) AS unrepaired
    FROM traced_charges
    GROUP BY source_month
)
SELECT
    source_month,
    if(untagged = 0, 1, cost / nullif(cost - untagged, 0)) AS delivered_rate,
    if(unrepaired = 0, 1, cost / nullif(cost - unrepaired, 0)) AS repaired_rate
FROM months
