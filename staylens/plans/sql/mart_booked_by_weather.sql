SELECT c.date AS date_calendar, w.city, count(*) AS amount_of_listings,
       ((fahrenheit - 32) * 5) / 9 AS avg_temp_in_celsius
FROM booked_in_period c
JOIN listing_rows l ON l.id = c.listing_id
JOIN weather_rows w ON w.date = c.date AND w.city = l.market
GROUP BY ALL
