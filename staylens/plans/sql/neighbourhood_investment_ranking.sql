SELECT market, neighbourhood_group_cleansed,
       count(DISTINCT listing_id) AS listings,
       avg(booked::INT) AS occupancy,
       sum(amount * booked::INT) / count(*) AS revenue_per_night,
       (rank() OVER (PARTITION BY market ORDER BY revenue_per_night DESC))::INT AS market_rank
FROM period_nights JOIN city_listings USING (listing_id)
WHERE neighbourhood_group_cleansed IS NOT NULL AND amount IS NOT NULL
GROUP BY market, neighbourhood_group_cleansed
