WITH slices AS (
    SELECT
        month AS source_month,
        slicing,
        if(slicing LIKE '%a%', linked_account_id, NULL) AS linked_account_id,
        if(slicing LIKE '%p%', product_name, NULL) AS product_name,
        if(slicing LIKE '%j%', project, NULL) AS project,
        coalesce(sum(unblended_cost) FILTER (NOT is_previous), 0) AS cost,
        coalesce(sum(unblended_cost) FILTER (is_previous), 0) AS previous_cost
    FROM (SELECT *, unnest(['a', 'p', 'j', 'ap', 'aj', 'pj', 'apj']) AS slicing FROM compared_charges)
    GROUP BY ALL
)
SELECT
    source_month,
    slicing,
    row_number() OVER (
        PARTITION BY source_month, slicing
        ORDER BY
            abs(cost - previous_cost) DESC, linked_account_id NULLS FIRST, product_name NULLS FIRST, project NULLS FIRST
    ) AS change_rank,
    linked_account_id, product_name, project, cost, previous_cost
FROM slices
WHERE cost <> previous_cost
QUALIFY change_rank <= 10
