SELECT date, count(listing_id) AS amount_of_listings, max(scraped_at) AS last_scraped_at
FROM booked_in_period
GROUP BY date
