SELECT market, (5 * floor(review_scores_rating / 5))::INT AS rating_band,
       count(DISTINCT listing_id) AS listings, count(*) AS reviews,
       avg((sentiments = 'positive')::INT) AS positive_share,
       avg((sentiments = 'negative')::INT) AS negative_share
FROM labelled_reviews JOIN city_listings USING (listing_id)
WHERE review_scores_rating IS NOT NULL
GROUP BY ALL
