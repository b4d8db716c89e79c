SELECT neighbourhood_group_cleansed, date, count(*) AS c_neighborhood
FROM calendar_rows JOIN listing_rows ON id = listing_id
WHERE available = 'f' AND neighbourhood_group_cleansed IS NOT NULL
GROUP BY ALL
