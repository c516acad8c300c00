WITH RECURSIVE names AS (
    SELECT project, folded, count(line_id) AS line_count, coalesce(sum(unblended_cost), 0) AS cost
    FROM folded_names
    LEFT JOIN normalize_bill ON tag_project = project
    GROUP BY ALL
    HAVING line_count > 0 OR project IN (SELECT project FROM cost_centre_map)
),
links AS (
    SELECT a.project, b.project AS other
    FROM names AS a
    JOIN names AS b
        ON a.folded = b.folded OR least(length(a.folded), length(b.folded)) >= 6 AND levenshtein(a.folded, b.folded) = 1
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT connected.project, links.other FROM connected JOIN links ON links.project = connected.other
)
SELECT
    own.project,
    first(member.project ORDER BY member.line_count DESC, member.project) AS preferred_project,
    count(*) AS cluster_size,
    own.line_count,
    sum(member.cost) AS cluster_cost
FROM names AS own
JOIN connected USING (project)
JOIN names AS member ON member.project = connected.other
GROUP BY ALL
