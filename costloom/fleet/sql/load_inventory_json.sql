WITH items(listing, account_id, item_id, children) AS (
    SELECT 'instance_listing', account_id, launch_id, list_count(instances) FROM instance_listing
    UNION SELECT 'security_group_listing', account_id, group_id, list_count(ip_permissions) FROM security_group_listing
    UNION SELECT 'address_listing', account_id, public_ip, 0 FROM address_listing
    UNION SELECT 'balancer_listing', account_id, balancer_name, list_count(instances) FROM balancer_listing
    UNION SELECT 'reservation_listing', account_id, reservation_id, 0 FROM reservation_listing
    UNION SELECT 'volume_listing', account_id, volume_id, list_count(attachments) FROM volume_listing
)
SELECT listing, account_id, item_id, coalesce(children, 0)::INT AS child_count FROM items
