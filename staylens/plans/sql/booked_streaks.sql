WITH marked AS (
    SELECT *,
           date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS opens
    FROM night_states WHERE booked
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY date) AS streak FROM marked)
GROUP BY listing_id, streak
