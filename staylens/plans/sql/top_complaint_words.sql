WITH counted AS (
    SELECT market, word, count(DISTINCT id) AS reviews
    FROM (
        SELECT market, id, lower(unnest(regexp_extract_all(comments, '\p{L}+'))) AS word
        FROM labelled_reviews JOIN city_listings USING (listing_id)
        WHERE sentiments = 'negative'
    )
    WHERE word IN (SELECT token FROM valences WHERE valence < 0)
    GROUP BY ALL
)
SELECT market,
       (row_number() OVER (PARTITION BY market ORDER BY reviews DESC, word))::INT AS position,
       word, reviews
FROM counted
QUALIFY position <= 20
