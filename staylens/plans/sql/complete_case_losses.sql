WITH gaps AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (scraped_at, amount)) IS NULL AS "\0"
    FROM listing_rows
),
cells AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY row_no) AS gap_count
    FROM (FROM gaps UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (gap FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT column_name, count(row_no) FILTER (gap) AS missing_rows,
       count(row_no) FILTER (gap AND gap_count = 1) AS only_missing_rows,
       count(row_no) FILTER (gap_count = 0) AS complete_rows
FROM cells
GROUP BY column_name
