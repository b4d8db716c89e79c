WITH measures AS (
    SELECT unnest(['price', 'accommodates', 'bathrooms', 'bedrooms', 'beds', 'square_feet',
                   'minimum_nights', 'maximum_nights', 'number_of_reviews',
                   'review_scores_rating']) AS name,
           unnest(range(1, 11)) AS place
),
measured AS (
    SELECT [amount, accommodates, bathrooms, bedrooms, beds, square_feet, minimum_nights,
            maximum_nights, number_of_reviews, review_scores_rating] AS cells
    FROM listing_rows
)
SELECT a.name AS x, b.name AS y, count(cells[a.place] + cells[b.place]) AS n,
       nullif(corr(cells[a.place], cells[b.place]), 'NaN') AS r
FROM measures a JOIN measures b ON true LEFT JOIN measured ON true
GROUP BY a.name, b.name
