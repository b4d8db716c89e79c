SELECT market, neighbourhood_group_cleansed,
       (row_number() OVER (
           PARTITION BY market, neighbourhood_group_cleansed ORDER BY score DESC, listing_id
       ))::INT AS position,
       listing_id AS id, score
FROM (SELECT *, review_scores_rating * number_of_reviews AS score FROM city_listings)
WHERE score IS NOT NULL
QUALIFY position <= 10
