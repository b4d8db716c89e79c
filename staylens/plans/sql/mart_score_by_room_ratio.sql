SELECT bathrooms / bedrooms AS bathrooms_bedrooms_ratio,
       avg(review_scores_rating * number_of_reviews) AS average_score
FROM listing_rows
WHERE bedrooms <> 0 AND bathrooms IS NOT NULL
  AND review_scores_rating IS NOT NULL AND number_of_reviews IS NOT NULL
GROUP BY ALL
ORDER BY 1 DESC
