SELECT * FROM (
    SELECT listing_id, date_text AS date, available, price, source_city, scraped_at,
           CASE WHEN listing_id IS NULL THEN 'no_listing_id'
                WHEN c.date IS NULL THEN 'bad_date'
                WHEN coalesce(available, '') NOT IN ('t', 'f') THEN 'bad_flag'
                WHEN price NOT IN (FROM markers) AND amount IS NULL THEN 'bad_price'
                WHEN listing_id NOT IN (SELECT id FROM listings) THEN 'unknown_listing'
           END AS reason
    FROM calendar_rows c
)
WHERE reason IS NOT NULL
