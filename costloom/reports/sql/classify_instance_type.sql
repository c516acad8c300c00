SELECT line_id, source_month, instance_type FROM current_charges
