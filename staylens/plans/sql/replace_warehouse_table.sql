SELECT id,
       nullif(price, '') AS price,
       nullif(neighbourhood_group_cleansed, '') AS neighbourhood_group_cleansed,
       nullif(market, '') AS market,
       nullif(description, '') AS description
FROM listings
WHERE scraped_at >= TIMESTAMPTZ '2016-09-01 00:00:00+00'
