WITH known AS (
    SELECT listing_id, date, amount FROM observations WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date ORDER BY scraped_at DESC, amount DESC
    ) = 1
),
valued AS (
    SELECT n.listing_id, booked, coalesce(earlier.amount, later.amount) AS value
    FROM night_states n
    ASOF LEFT JOIN known earlier ON earlier.listing_id = n.listing_id AND n.date >= earlier.date
    ASOF LEFT JOIN known later ON later.listing_id = n.listing_id AND n.date < later.date
)
SELECT listing_id, count(*) AS nights, count(*) FILTER (booked) AS booked_nights,
       count(*) FILTER (booked AND value IS NULL) AS unpriced_nights,
       coalesce(sum(value) FILTER (booked), 0) AS revenue
FROM valued
GROUP BY listing_id
