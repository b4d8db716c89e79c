SELECT neighbourhood_group_cleansed, date, count(*) AS c_neighborhood,
       count(*) FILTER (c.scraped_at >= TIMESTAMPTZ '2016-12-01 00:00:00+00') AS added
FROM calendar_rows c JOIN listing_rows ON id = listing_id
WHERE available = 'f' AND neighbourhood_group_cleansed IS NOT NULL
GROUP BY ALL
