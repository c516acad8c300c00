SELECT DISTINCT public_ip, account_id, allocation_id, coalesce(instance_id, 'Null') AS instance_id FROM address_listing
