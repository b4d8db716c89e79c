SELECT market AS city, count(*) AS days,
       nullif(corr(occupancy, celsius), 'NaN') AS r,
       nullif(regr_slope(occupancy, celsius), 'NaN') AS slope_per_degree
FROM (
    SELECT market, date, (fahrenheit - 32) * 5 / 9 AS celsius, avg(booked::INT) AS occupancy
    FROM period_nights JOIN city_listings USING (listing_id) JOIN temperatures USING (market, date)
    GROUP BY ALL
)
GROUP BY market
