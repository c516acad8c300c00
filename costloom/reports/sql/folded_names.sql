-- Every project name with its folded form. DuckDB measures edits in bytes, so each distinct character
-- is given a one-byte code; this holds for up to 127 of them.
WITH names AS (
    SELECT project FROM trace_projects UNION SELECT project FROM cost_centre_map
),
letters AS (
    SELECT
        project,
        [
            if(letter BETWEEN 'A' AND 'Z', lower(letter), letter)
            FOR letter IN regexp_extract_all(project, '[^ \t\x{A0}-]')
        ] AS letters
    FROM names
    WHERE project IS NOT NULL
)
SELECT project, array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters], '') AS folded
FROM (SELECT *, (SELECT list_distinct(flatten(list(letters))) FROM letters) AS alphabet FROM letters)
