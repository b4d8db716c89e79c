SELECT
    market,
    (SELECT count(DISTINCT id) FROM listing_rows WHERE market = m.market) AS listings,
    (SELECT count(*) FROM calendar_nights
     WHERE available = 'f'
       AND listing_id IN (SELECT id FROM listing_rows WHERE market = m.market)) AS booked_rows,
    (SELECT count(*) FROM labelled_reviews
     WHERE listing_id IN (SELECT id FROM listing_rows WHERE market = m.market)) AS review_rows,
    (SELECT count(DISTINCT date) FROM weather_rows
     WHERE city = m.market AND date BETWEEN '2016-01-01' AND '2018-01-01') AS weather_days
FROM (SELECT DISTINCT market FROM listing_rows WHERE market IS NOT NULL) m
