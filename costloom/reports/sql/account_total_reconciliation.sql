WITH sums AS (
    SELECT
        delivery_id,
        nullif(linked_account_id, '') AS linked_account_id,
        sum(coalesce(amounts[5], 0)) FILTER (is_charge) AS line_cost,
        sum(coalesce(amounts[5], 0)) FILTER (record_type = 'AccountTotal') AS stated_cost
    FROM typed_export
    WHERE is_charge OR record_type = 'AccountTotal'
    GROUP BY ALL
)
SELECT
    *,
    line_cost - stated_cost AS cost_gap,
    CASE
        WHEN stated_cost IS NULL THEN 'no_total'
        WHEN line_cost IS NULL THEN 'no_lines'
        WHEN abs(line_cost - stated_cost) <= 0.01 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM sums
