-- The raw bill with each line's repaired project.
SELECT * FROM normalize_bill JOIN (SELECT line_id, project, fill_source FROM trace_projects) USING (line_id)
