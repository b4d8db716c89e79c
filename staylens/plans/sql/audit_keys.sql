WITH keyed AS (
    SELECT 'listings' AS table_name, id::VARCHAR AS key, NULL::BIGINT AS listing_id FROM listings
    UNION ALL SELECT 'calendar_nights', listing_id || '/' || date, listing_id FROM calendar_nights
    UNION ALL SELECT 'reviews', id::VARCHAR, listing_id FROM reviews
    UNION ALL SELECT 'labelled_reviews', id::VARCHAR, listing_id FROM labelled_reviews
),
sized AS (
    SELECT *, count(key) OVER (PARTITION BY table_name, key) AS size,
           listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings) AS orphan
    FROM keyed
)
SELECT table_name, count(size) AS row_count, count(*) FILTER (size = 0) AS null_key_rows,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (size > 1) AS repeated_keys,
       coalesce(max(size), 0) AS max_rows_per_key, count(*) FILTER (orphan) AS orphan_rows
FROM (VALUES ('listings'), ('calendar_nights'), ('reviews'), ('labelled_reviews')) t(table_name)
LEFT JOIN sized USING (table_name)
GROUP BY table_name
