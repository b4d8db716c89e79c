SELECT id, scraped_at, compound, sentiments FROM scored_reviews
