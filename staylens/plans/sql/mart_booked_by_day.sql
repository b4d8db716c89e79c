SELECT count(listing_id) AS amount_of_listings, date FROM booked_in_period GROUP BY date
