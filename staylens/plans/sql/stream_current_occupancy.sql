SELECT date, count(*) AS nights, count(*) FILTER (booked) AS booked_nights,
       avg(booked::INT) AS occupancy
FROM night_states
GROUP BY date
