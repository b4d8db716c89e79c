WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS review FROM labelled_reviews)
SELECT sentiments, count(*) AS reviews, sum(pairs)::BIGINT AS night_pairs,
       avg(occupancy) AS avg_occupancy
FROM (
    SELECT review, sentiments, count(*) AS pairs, avg(booked::INT) AS occupancy
    FROM numbered r JOIN night_states n
      ON n.listing_id = r.listing_id AND n.date - r.date BETWEEN 1 AND 30
    GROUP BY ALL
)
GROUP BY sentiments
