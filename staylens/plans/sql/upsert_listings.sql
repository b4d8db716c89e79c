SELECT * EXCLUDE (amount) FROM latest_listings
