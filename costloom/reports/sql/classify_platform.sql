SELECT line_id, source_month, platform FROM current_charges
