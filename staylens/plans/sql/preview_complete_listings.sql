SELECT (row_number() OVER (ORDER BY id, scraped_at))::INT AS position, id,
       accommodates, bathrooms, bedrooms, beds, square_feet, minimum_nights, maximum_nights,
       number_of_reviews, review_scores_rating
FROM listing_rows
WHERE COLUMNS(* EXCLUDE (amount)) IS NOT NULL
QUALIFY position <= 6
