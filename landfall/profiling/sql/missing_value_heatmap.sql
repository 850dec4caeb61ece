-- uses: filings
WITH dated AS (
    SELECT * EXCLUDE (country_code, departure_date, filed_on, admitted_until) FROM filings
),
flags AS (
    SELECT
        arrival_date AS day,
        coalesce(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', false)
        OR COLUMNS(*) IS NULL
    FROM dated
)
SELECT
    day AS arrival_date,
    name AS column_name,
    count(*) AS row_count,
    count(*) FILTER (value) AS missing,
    avg(value::INT) AS missing_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (day)))
WHERE name <> 'arrival_date'
GROUP BY ALL
