WITH city_days AS (
    SELECT city, DATE '2016-01-01' + unnest(range(732))::INT AS date
    FROM (VALUES ('Boston'), ('Seattle')) c(city)
),
reported AS (
    SELECT d.city, d.date, count(w.city) AS reports, count(fahrenheit) AS readings
    FROM city_days d LEFT JOIN weather_rows w ON w.city = d.city AND w.date = d.date
    GROUP BY ALL
)
SELECT city, date,
       CASE reports WHEN 0 THEN 'missing' WHEN 1 THEN 'no_temperature' ELSE 'repeated' END
           AS problem,
       reports,
       (SELECT count(*) FROM calendar_rows
        WHERE date = r.date AND available = 'f'
          AND listing_id IN (SELECT id FROM listings WHERE market = r.city)) AS booked_rows
FROM reported r
WHERE NOT (reports = 1 AND readings = 1)
