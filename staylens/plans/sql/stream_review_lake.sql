SELECT DISTINCT id, scraped_at, listing_id, date, sentiments FROM scored_reviews
