SELECT market, date_trunc('month', date)::DATE AS month,
       count(DISTINCT listing_id) AS listings, count(*) AS nights,
       count(*) FILTER (booked) AS booked_nights, avg(booked::INT) AS occupancy
FROM night_states JOIN city_listings USING (listing_id)
GROUP BY ALL
