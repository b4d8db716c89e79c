SELECT date, sentiments, count(*) AS count, market AS amount
FROM labelled_reviews JOIN listings l ON l.id = listing_id
WHERE market IN ('Boston', 'Seattle')
GROUP BY ALL
