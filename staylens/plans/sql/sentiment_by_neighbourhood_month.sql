SELECT *, (positive - negative) / reviews AS net_sentiment,
       sum(positive - negative) OVER to_date / sum(reviews) OVER to_date AS net_to_date
FROM (
    SELECT market, neighbourhood_group_cleansed, date_trunc('month', date)::DATE AS month,
           count(*) AS reviews,
           count(*) FILTER (sentiments = 'positive') AS positive,
           count(*) FILTER (sentiments = 'negative') AS negative
    FROM labelled_reviews JOIN city_listings USING (listing_id)
    WHERE date IS NOT NULL AND neighbourhood_group_cleansed IS NOT NULL
    GROUP BY ALL
)
WINDOW to_date AS (PARTITION BY market, neighbourhood_group_cleansed ORDER BY month)
