WITH scrapes AS (
    SELECT listing_id, date, scraped_at, bool_or(available = 'f') AS booked
    FROM observations GROUP BY ALL
),
changes AS (
    SELECT * FROM scrapes
    QUALIFY booked <> lag(booked) OVER (PARTITION BY listing_id, date ORDER BY scraped_at)
)
SELECT market,
       floor((date - make_timestamp(epoch_us(changes.scraped_at))::DATE) / 7)::INT AS lead_weeks,
       count(*) FILTER (booked) AS bookings,
       count(*) FILTER (NOT booked) AS cancellations
FROM changes JOIN city_listings USING (listing_id)
GROUP BY ALL
