SELECT market, room_type, count(*) AS listings, avg(ratio) AS avg_ratio
FROM (
    SELECT listing_id,
           avg(amount) FILTER (dayname(date) IN ('Friday', 'Saturday'))
           / avg(amount) FILTER (dayname(date) NOT IN ('Friday', 'Saturday')) AS ratio
    FROM observations WHERE available = 't' AND amount > 0 GROUP BY listing_id
) JOIN city_listings USING (listing_id)
WHERE ratio IS NOT NULL
GROUP BY ALL
