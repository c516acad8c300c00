WITH costs AS (
    SELECT project, (source_month || '-01')::TIMESTAMP AS month, sum(total_cost) AS cost
    FROM allocate_untagged_cost
    GROUP BY ALL
),
bills AS (
    SELECT (source_month || '-01')::TIMESTAMP AS month, sum(unblended_cost) AS billed FROM normalize_bill GROUP BY ALL
),
grid AS (
    SELECT project, unnest(generate_series(min(month), (SELECT max(month) FROM bills), INTERVAL 1 MONTH)) AS month
    FROM costs
    WHERE project IS NOT NULL
    GROUP BY project
)
SELECT
    project,
    strftime(month, '%Y-%m') AS source_month,
    coalesce(cost, 0) AS total_cost,
    lag(coalesce(cost, 0)) OVER (PARTITION BY project ORDER BY month) AS previous_cost,
    sum(coalesce(cost, 0)) OVER (PARTITION BY project, year(month) ORDER BY month) AS year_to_date_cost,
    coalesce(cost, 0) / nullif(billed, 0) AS month_share
FROM grid
LEFT JOIN costs USING (project, month)
LEFT JOIN bills USING (month)
