SELECT market, window_start, count(*) AS reviews,
       count(*) FILTER (sentiments = 'negative') AS negative,
       avg((sentiments = 'negative')::INT) AS negative_share
FROM (
    SELECT market, sentiments, date - unnest(range(28))::INT AS window_start
    FROM labelled_reviews JOIN city_listings USING (listing_id)
)
WHERE dayname(window_start) = 'Monday'
GROUP BY ALL
