-- DuckDB measures edit distance in bytes, so each pair is first respelled in single-byte letters.
-- uses: filings, country_names, measurements
WITH known AS (SELECT DISTINCT country FROM measurements WHERE country IS NOT NULL),
pairs AS (
    SELECT
        *,
        upper(trim(country_name, ' ')) AS one,
        upper(trim(country, ' ')) AS other,
        array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS bytes
    FROM (SELECT country_code, count(*) AS arrivals FROM filings GROUP BY ALL)
    JOIN country_names USING (country_code)
    LEFT JOIN known ON country <> country_name
    WHERE country_name IS NOT NULL AND country_name NOT IN (FROM known)
)
SELECT
    country_code,
    country_name,
    arrivals,
    country AS suggestion,
    levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))::INT AS distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY country_code, country_name ORDER BY distance, country) = 1
