SELECT m.line_id AS monitoring_line_id, i.line_id AS instance_line_id, m.parent_id, i.tag_project AS instance_project
FROM current_charges AS m
LEFT JOIN normalize_bill AS i ON i.resource_id = m.parent_id
    AND i.usage_type LIKE '%BoxUsage:%'
    AND i.usage_start BETWEEN m.usage_start - INTERVAL 2 HOUR AND m.usage_start
WHERE m.parent_id IS NOT NULL
