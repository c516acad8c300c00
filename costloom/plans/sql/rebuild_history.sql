SELECT * FROM publishable_totals WHERE delivery_id IN (SELECT delivery_id FROM resolve_month_version WHERE is_best)
