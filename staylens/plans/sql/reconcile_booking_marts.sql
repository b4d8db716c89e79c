SELECT date, count(*) AS booked_rows, count(*) FILTER (m = 0) AS orphan_rows,
       sum(greatest(m - 1, 0))::BIGINT AS extra_rows, sum(m)::BIGINT AS joined_rows
FROM (
    SELECT date, (SELECT count(*) FROM listings WHERE id = listing_id) AS m
    FROM booked_in_period WHERE listing_id IS NOT NULL
)
GROUP BY date
