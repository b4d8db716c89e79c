SELECT market, neighbourhood_group_cleansed, count(*) AS days,
       round(regr_slope(occupancy, date - DATE '2016-09-06'), 9) + 0 AS slope_per_day
FROM (
    SELECT market, neighbourhood_group_cleansed, date, avg(booked::INT) AS occupancy
    FROM period_nights JOIN city_listings USING (listing_id)
    WHERE neighbourhood_group_cleansed IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 2
