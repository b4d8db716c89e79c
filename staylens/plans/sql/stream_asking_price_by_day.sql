SELECT date, market AS city, count(c.amount) AS priced_pairs, avg(c.amount) AS avg_price_in_usd
FROM calendar_rows c JOIN listing_rows ON id = listing_id
WHERE available = 't' AND market IN ('Boston', 'Seattle')
GROUP BY date, market
