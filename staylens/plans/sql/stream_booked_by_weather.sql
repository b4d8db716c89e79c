SELECT date, market AS city, count(*) AS booked_rows,
       ((fahrenheit - 32) * 5) / 9 AS avg_temp_in_celsius
FROM booked_in_period JOIN city_listings USING (listing_id) JOIN temperatures USING (market, date)
GROUP BY ALL
