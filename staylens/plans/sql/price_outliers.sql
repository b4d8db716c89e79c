SELECT *, if(amount < q1, 'low', 'high') AS side
FROM (
    SELECT listing_id AS id, market, room_type, amount,
           quantile_cont(amount, 0.25) OVER peers AS q1,
           quantile_cont(amount, 0.75) OVER peers AS q3
    FROM city_listings
    WINDOW peers AS (PARTITION BY market, room_type)
)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
