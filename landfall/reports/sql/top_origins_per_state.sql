-- uses: filings, country_names
SELECT
    i94addr AS state_code,
    row_number() OVER (PARTITION BY i94addr ORDER BY count(*) DESC, country_code)::INT AS position,
    country_code,
    (SELECT min(country_name) FROM country_names n WHERE n.country_code = filings.country_code)
        AS country_name,
    count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY i94addr) AS share
FROM filings
WHERE i94addr IS NOT NULL AND country_code IS NOT NULL
GROUP BY i94addr, country_code
QUALIFY position <= 5
