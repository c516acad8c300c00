WITH loads AS (
    SELECT platform, instance_series, date_trunc('hour', usage_start) AS hour, sum(instance_usage) AS units
    FROM current_charges
    WHERE is_instance_hour AND usage_start IS NOT NULL AND platform || instance_series IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM loads)) AS hour
    FROM (SELECT DISTINCT platform, instance_series FROM loads)
),
curves AS (
    SELECT platform, instance_series, list_sort(list(coalesce(units, 0)), 'DESC') AS curve
    FROM grid
    LEFT JOIN loads USING (platform, instance_series, hour)
    GROUP BY ALL
),
advice AS (
    SELECT *, curve[(len(curve) * break_even_percent + 99) // 100] AS advised_units
    FROM (SELECT *, unnest([20, 40, 60]) AS break_even_percent FROM curves)
)
SELECT
    platform, instance_series, break_even_percent, advised_units,
    curve[1] AS peak_units,
    list_sum(curve) AS total_units,
    list_sum([least(units, advised_units) FOR units IN curve]) AS covered_units
FROM advice
