SELECT table_name, price,
       if(regexp_full_match(translate(price, '$,', ''), '-?[0-9]+(\.[0-9]+)?'),
          TRY_CAST(translate(price, '$,', '') AS DOUBLE), NULL) AS amount,
       CASE WHEN amount IS NOT NULL THEN 'ok'
            WHEN price IS NULL OR price IN (FROM markers) THEN 'missing'
            ELSE 'malformed' END AS status,
       row_count
FROM (
    SELECT 'listings' AS table_name, price, count(*) AS row_count FROM listings GROUP BY price
    UNION ALL
    SELECT 'calendar_nights', price, count(*) FROM calendar_nights GROUP BY price
)
