WITH daily AS (
    SELECT project, usage_start::DATE AS usage_day, coalesce(sum(unblended_cost), 0) AS day_cost
    FROM traced_charges
    WHERE project IS NOT NULL AND usage_start IS NOT NULL
    GROUP BY ALL
),
judged AS (SELECT * FROM daily QUALIFY usage_day >= min(usage_day) OVER (PARTITION BY project) + 21),
baselines AS (
    SELECT j.project, j.usage_day, j.day_cost, list_sort(list(coalesce(earlier.day_cost, 0))) AS costs
    FROM (SELECT *, unnest(range(1, 22))::INT AS back FROM judged) AS j
    LEFT JOIN daily AS earlier ON earlier.project = j.project AND earlier.usage_day = j.usage_day - back
    GROUP BY ALL
),
medians AS (
    SELECT
        * EXCLUDE (costs),
        costs[11] AS median_cost,
        list_sort([abs(cost - costs[11]) FOR cost IN costs])[11] AS median_deviation
    FROM baselines
)
SELECT * FROM medians WHERE median_deviation > 0 AND day_cost > median_cost + 6 * median_deviation
