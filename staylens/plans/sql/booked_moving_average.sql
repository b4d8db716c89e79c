WITH counted AS (
    SELECT market, date, count(*) AS n
    FROM night_states JOIN city_listings USING (listing_id) WHERE booked GROUP BY ALL
),
series AS (
    SELECT market, date, coalesce(n, 0) AS booked_nights
    FROM (
        SELECT market, DATE '2016-09-06' + unnest(range(119))::INT AS date
        FROM (VALUES ('Boston'), ('Seattle')) m(market)
    ) LEFT JOIN counted USING (market, date)
)
SELECT
    *,
    (SELECT avg(booked_nights) FROM series
     WHERE market = s.market AND date BETWEEN s.date - 6 AND s.date) AS avg_7d,
    booked_nights
        - (SELECT booked_nights FROM series WHERE market = s.market AND date = s.date - 7)
        AS change_7d
FROM series s
