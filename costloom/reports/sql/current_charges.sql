-- The classified charges of each month's current delivery.
SELECT * FROM classified_charges WHERE is_current
