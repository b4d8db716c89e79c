SELECT property_type, date, count(*) AS amount_of_listings
FROM booked_in_period JOIN listing_rows ON id = listing_id
GROUP BY ALL
