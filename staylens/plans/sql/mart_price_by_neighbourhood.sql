SELECT avg(amount) AS avg_price_in_usd, neighbourhood_group_cleansed, market AS city
FROM listing_rows
WHERE market IN ('Boston', 'Seattle')
GROUP BY neighbourhood_group_cleansed, market
