SELECT (3 - bit_count(grouping(market, neighbourhood_group_cleansed, property_type)))::INT AS depth,
       market, neighbourhood_group_cleansed, property_type, count(*) AS row_count,
       avg(amount) AS avg_price, min(amount) AS min_price, max(amount) AS max_price
FROM listing_rows
GROUP BY ROLLUP (market, neighbourhood_group_cleansed, property_type)
