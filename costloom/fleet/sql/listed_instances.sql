-- Each instance once, with its last Project and Name tags and its first public address.
WITH elements AS (
    SELECT account_id, launch_id, unnest(instances) AS item, generate_subscripts(instances, 1) AS position
    FROM instance_listing
)
SELECT
    account_id,
    item.instance_id,
    item.instance_type,
    item.instance_state.state_name,
    if(item.platform = 'windows', 'Windows', 'Linux/UNIX') AS platform,
    ([tag.tag_value FOR tag IN item.tags IF tag.tag_key = 'Project'])[-1] AS project,
    ([tag.tag_value FOR tag IN item.tags IF tag.tag_key = 'Name'])[-1] AS instance_name,
    list_any_value([card.association.public_ip FOR card IN item.network_interfaces]) AS public_ip,
    item.security_groups
FROM elements
WHERE item.instance_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, item.instance_id ORDER BY launch_id, position) = 1
