SELECT volume_id, account_id, volume_type, size_gb, create_time, project FROM flatten_volumes WHERE NOT is_attached
