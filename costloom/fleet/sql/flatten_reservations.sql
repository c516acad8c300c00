SELECT DISTINCT * FROM reservation_listing
