WITH RECURSIVE admits AS (
    SELECT DISTINCT account_id, group_id, unnest(source_group_ids) AS admitted FROM inbound_rules
),
walks AS (
    SELECT account_id, group_id, 0 AS hops, group_id AS entry FROM inbound_rules WHERE list_contains(cidrs, '0.0.0.0/0')
    UNION
    SELECT admits.account_id, admits.group_id, hops + 1, entry
    FROM walks
    JOIN admits ON admits.account_id = walks.account_id AND admitted = walks.group_id
    WHERE admitted <> admits.group_id AND hops < (SELECT count(DISTINCT group_id) FROM admits)
),
paths AS (
    SELECT group_id, min(hops) AS hops, first(entry ORDER BY hops, entry) AS entry_group_id FROM walks GROUP BY ALL
),
sizes AS (SELECT account_id, group_id, count(DISTINCT instance_id) AS instances FROM flatten_instances GROUP BY ALL)
SELECT DISTINCT group_id, account_id, hops, entry_group_id, coalesce(instances, 0) AS instance_count
FROM security_group_listing
LEFT JOIN paths USING (group_id)
LEFT JOIN sizes USING (account_id, group_id)
