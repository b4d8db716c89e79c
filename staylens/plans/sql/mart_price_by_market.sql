SELECT avg(amount) AS avg_price_in_usd, market
FROM listing_rows
WHERE market IN ('Boston', 'Seattle', 'San Francisco')
GROUP BY market
