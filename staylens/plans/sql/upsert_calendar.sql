SELECT listing_id, date, available, amount, scraped_at
FROM observations
QUALIFY row_number() OVER (
    PARTITION BY listing_id, date ORDER BY scraped_at DESC, available, amount DESC NULLS LAST
) = 1
