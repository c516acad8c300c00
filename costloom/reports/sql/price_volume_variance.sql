WITH sums AS (
    SELECT
        month AS source_month, product_name, usage_type,
        coalesce(sum(usage_quantity) FILTER (NOT is_previous), 0) AS quantity,
        coalesce(sum(unblended_cost) FILTER (NOT is_previous), 0) AS cost,
        coalesce(sum(usage_quantity) FILTER (is_previous), 0) AS previous_quantity,
        coalesce(sum(unblended_cost) FILTER (is_previous), 0) AS previous_cost
    FROM compared_charges
    WHERE product_name IS NOT NULL AND usage_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantity::DOUBLE * previous_cost / nullif(previous_quantity, 0) AS cost_at_previous_rate FROM sums
