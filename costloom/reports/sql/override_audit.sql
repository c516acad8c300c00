WITH entries AS (
    SELECT
        *,
        CASE
            WHEN (resource_id <> '' AND project <> '') IS NOT TRUE THEN 'unusable'
            WHEN entry_no > min(entry_no) FILTER (project <> '') OVER (PARTITION BY resource_id) THEN 'shadowed'
        END AS flaw
    FROM resource_overrides
)
SELECT
    entry_no,
    resource_id,
    entries.project,
    CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN count(line_id) = 0 THEN 'unbilled'
        WHEN count(tag_project) > 0 AND count(*) FILTER (tag_project = entries.project) = 0 THEN 'contradicted'
        WHEN bool_or(fill_source = 'override') THEN 'applied'
        ELSE 'unneeded'
    END AS verdict,
    coalesce(sum(unblended_cost) FILTER (flaw IS NULL AND fill_source = 'override'), 0) AS assigned_cost
FROM entries
LEFT JOIN traced_charges USING (resource_id)
GROUP BY entry_no, resource_id, entries.project, flaw
