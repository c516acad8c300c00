SELECT * EXCLUDE (delivery_id, is_current, file_position) FROM delivered_charges WHERE is_current
