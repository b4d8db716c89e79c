SELECT market AS city, (5 * floor((fahrenheit - 32) / 9))::INT AS band_celsius,
       count(DISTINCT date) AS days, count(*) AS nights, avg(booked::INT) AS occupancy
FROM night_states JOIN city_listings USING (listing_id) JOIN temperatures USING (market, date)
GROUP BY ALL
