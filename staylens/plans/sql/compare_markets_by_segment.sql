SELECT property_type, room_type,
       count(*) FILTER (market = 'Boston') AS boston_listings,
       count(*) FILTER (market = 'Seattle') AS seattle_listings,
       median(amount) FILTER (market = 'Boston') AS boston_median,
       median(amount) FILTER (market = 'Seattle') AS seattle_median,
       boston_median / nullif(seattle_median, 0) AS price_ratio
FROM city_listings
WHERE amount IS NOT NULL
GROUP BY property_type, room_type
