SELECT line_id, source_month, instance_series, instance_size, instance_scale, instance_usage FROM current_charges
