WITH lines AS (SELECT * FROM inherit_monitoring_project JOIN amortize_pool_cost USING (line_id, source_month)),
months AS (
    SELECT
        source_month,
        if(
            abs(coalesce(fsum(adjusted_cost) FILTER (project IS NULL), 0)) < 5e-11,
            1,
            fsum(adjusted_cost) / nullif(round(fsum(adjusted_cost) FILTER (project IS NOT NULL), 10), 0)
        ) AS uplift
    FROM lines
    GROUP BY source_month
)
SELECT
    line_id, source_month, project, adjusted_cost, uplift,
    CASE
        WHEN uplift IS NULL THEN adjusted_cost
        WHEN project IS NULL THEN 0
        ELSE adjusted_cost * uplift
    END AS total_cost
FROM lines
JOIN months USING (source_month)
