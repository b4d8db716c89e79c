-- The terms that the statements in this folder share.
WITH markers AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS marker
),
listing_rows AS (
    SELECT
        id,
        if(price IN (FROM markers), NULL, price) AS price,
        if(neighbourhood_group_cleansed IN (FROM markers), NULL, neighbourhood_group_cleansed)
            AS neighbourhood_group_cleansed,
        if(city IN (FROM markers), NULL, city) AS city,
        if(state IN (FROM markers), NULL, state) AS state,
        if(market IN (FROM markers), NULL, market) AS market,
        if(country IN (FROM markers), NULL, country) AS country,
        if(property_type IN (FROM markers), NULL, property_type) AS property_type,
        if(room_type IN (FROM markers), NULL, room_type) AS room_type,
        accommodates,
        if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
        if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
        if(isnan(beds), NULL, beds) AS beds,
        if(bed_type IN (FROM markers), NULL, bed_type) AS bed_type,
        if(isnan(square_feet), NULL, square_feet) AS square_feet,
        minimum_nights,
        maximum_nights,
        number_of_reviews,
        if(isnan(review_scores_rating), NULL, review_scores_rating) AS review_scores_rating,
        scraped_at,
        if(regexp_full_match(translate(price, '$,', ''), '-?[0-9]+(\.[0-9]+)?'),
           TRY_CAST(translate(price, '$,', '') AS DOUBLE), NULL) AS amount
    FROM listings
),
latest_listings AS (
    SELECT * FROM listing_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
),
city_listings AS (
    SELECT * RENAME (id AS listing_id) FROM latest_listings WHERE market IN ('Boston', 'Seattle')
),
calendar_rows AS (
    SELECT
        * EXCLUDE (date),
        date AS date_text,
        if(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001',
           TRY_CAST(date AS DATE), NULL) AS date,
        if(regexp_full_match(translate(price, '$,', ''), '-?[0-9]+(\.[0-9]+)?'),
           TRY_CAST(translate(price, '$,', '') AS DOUBLE), NULL) AS amount
    FROM calendar_nights
),
booked_in_period AS (
    SELECT * FROM calendar_rows WHERE available = 'f' AND date BETWEEN '2016-09-06' AND '2017-01-02'
),
observations AS (
    SELECT * FROM calendar_rows
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IN ('t', 'f')
),
night_states AS (
    SELECT listing_id, date, available = 'f' AS booked FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date ORDER BY scraped_at DESC, available
    ) = 1
),
period_nights AS (
    SELECT * FROM night_states WHERE date BETWEEN '2016-09-06' AND '2017-01-02'
),
weather_rows AS (
    SELECT 'Boston' AS city,
           TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
           if(isnan(avg_temp_f), NULL, avg_temp_f) AS fahrenheit
    FROM weather_boston
    UNION ALL
    SELECT 'Seattle',
           if(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(date AS DATE), NULL),
           if(isnan(tmax + tmin), NULL, (tmax + tmin) / 2)
    FROM weather_seattle
),
temperatures AS (
    SELECT city AS market, date, avg(fahrenheit) AS fahrenheit
    FROM weather_rows WHERE fahrenheit IS NOT NULL GROUP BY ALL
),
valences AS (
    SELECT token, arg_max(valence, line_no) AS valence FROM sentiment_lexicon GROUP BY token
),
texts AS MATERIALIZED (
    SELECT comments, md5(comments) AS text_id
    FROM (SELECT comments FROM reviews UNION SELECT comments FROM labelled_reviews)
),
pieces AS (
    SELECT text_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT text_id, regexp_split_to_array(comments, '[ \t\n\r\f\v]+') AS parts FROM texts)
),
tokens AS (
    SELECT text_id, place, lower(form) AS token,
           regexp_matches(form, '\p{Lu}') AND NOT regexp_matches(form, '\p{Ll}') AS shouted
    FROM (
        SELECT *, if(lower(piece) IN (SELECT token FROM valences), piece,
                     regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS form
        FROM pieces
    )
    WHERE length(form) >= 2
),
token_scores AS (
    SELECT
        text_id,
        (valence + sign(valence) * (
            if(shouted AND NOT bool_and(shouted) OVER whole, 0.733, 0)::DOUBLE
            + lag(degree, 1, 0) OVER reading
            + lag(degree, 2, 0) OVER reading * 0.95
            + lag(degree, 3, 0) OVER reading * 0.9
        ))
        * pow(-0.74, count(*) FILTER (kind = 'negation')
                     OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
        * coalesce(1 + sign(place - min(place) FILTER (token = 'but') OVER whole) / 2, 1)
        * (kind IS NULL)::INT AS score
    FROM (
        SELECT *, CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
                  * 0.293::DOUBLE AS degree
        FROM tokens LEFT JOIN valences USING (token) LEFT JOIN sentiment_modifiers USING (token)
    )
    WINDOW whole AS (PARTITION BY text_id), reading AS (PARTITION BY text_id ORDER BY place)
),
text_scores AS (
    SELECT
        comments,
        length(comments) - length(replace(comments, '!', '')) AS exclamations,
        length(comments) - length(replace(comments, '?', '')) AS questions,
        if(abs(total) > 1e-9,
           total + sign(total) * (least(exclamations, 4) * 0.292 + CASE
               WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END),
           0) AS s,
        round(s / sqrt(s * s + 15), 4) + 0 AS compound,
        CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
             ELSE 'neutral' END AS label
    FROM texts
    LEFT JOIN (SELECT text_id, sum(score) AS total FROM token_scores GROUP BY ALL) USING (text_id)
),
scored_reviews AS (
    SELECT r.*, compound, label AS sentiments
    FROM reviews r JOIN text_scores t ON r.comments IS NOT DISTINCT FROM t.comments
)
