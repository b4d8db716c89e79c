WITH starts AS (
    SELECT * FROM (SELECT DISTINCT id, scraped_at, amount, market FROM listing_rows)
    WINDOW history AS (PARTITION BY id ORDER BY scraped_at)
    QUALIFY row_number() OVER history = 1
         OR amount IS DISTINCT FROM lag(amount) OVER history
         OR market IS DISTINCT FROM lag(market) OVER history
)
SELECT id, (row_number() OVER history)::INT AS version, amount, market,
       scraped_at AS valid_from, lead(scraped_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY scraped_at)
