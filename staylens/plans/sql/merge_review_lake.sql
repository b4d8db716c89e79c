WITH versions AS (
    SELECT *, coalesce(if(comments IN (FROM markers), NULL, comments), '') AS text FROM reviews
),
first_lake AS (
    SELECT id, arg_max(text, scraped_at) AS first_text FROM versions
    WHERE scraped_at < TIMESTAMPTZ '2016-11-01 00:00:00+00' GROUP BY id
)
SELECT id, listing_id, date, scraped_at, coalesce(label, 'neutral') AS sentiments,
       CASE WHEN first_text IS NULL THEN 'new' WHEN first_text <> text THEN 'edited'
            ELSE 'unchanged' END AS change
FROM versions LEFT JOIN first_lake USING (id) LEFT JOIN text_scores t ON t.comments = text
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
