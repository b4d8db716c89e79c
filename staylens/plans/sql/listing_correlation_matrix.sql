WITH measures AS (
    SELECT unnest(['accommodates', 'bathrooms', 'bedrooms', 'beds', 'square_feet', 'minimum_nights',
                   'maximum_nights', 'number_of_reviews', 'review_scores_rating']) AS name,
           unnest(range(1, 10)) AS place
),
complete AS (
    SELECT [accommodates, bathrooms, bedrooms, beds, square_feet, minimum_nights, maximum_nights,
            number_of_reviews, review_scores_rating] AS cells
    FROM listing_rows WHERE COLUMNS(* EXCLUDE (amount)) IS NOT NULL
)
SELECT a.name AS x, b.name AS y,
       if(a.name = b.name, 1, nullif(corr(cells[a.place], cells[b.place]), 'NaN')) AS r
FROM measures a JOIN measures b ON true LEFT JOIN complete ON true
GROUP BY a.name, b.name
