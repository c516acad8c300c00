WITH unmapped AS (
    SELECT project, folded, coalesce(sum(unblended_cost), 0) AS unblended_cost
    FROM traced_charges
    JOIN folded_names USING (project)
    ANTI JOIN cost_centre_map USING (project)
    GROUP BY ALL
),
entries AS (SELECT * FROM cost_centre_map JOIN folded_names USING (project))
SELECT
    u.project,
    unblended_cost,
    e.project AS suggested_project,
    levenshtein(u.folded, e.folded) AS edit_distance,
    cost_division
FROM unmapped AS u
LEFT JOIN entries AS e ON levenshtein(u.folded, e.folded) <= 2
QUALIFY row_number() OVER (PARTITION BY u.project ORDER BY edit_distance, entry_no) = 1
