-- Adding 0.0 makes -0.0 the same text as 0.0.
-- uses: arrivals, country_names, measurements, complete_demographics
WITH tests AS (
    SELECT 'calendar' AS link, (if(isnan(arrdate), NULL, arrdate) + 0.0)::VARCHAR AS key,
        arrival_date IS NOT NULL AS found
    FROM arrivals
    UNION ALL
    SELECT 'country', (country_code + 0.0)::VARCHAR,
        country_code IN (SELECT country_code FROM country_names WHERE country_name IS NOT NULL)
    FROM arrivals
    UNION ALL
    SELECT 'temperature', (country_code + 0.0)::VARCHAR, country_code IN (
        SELECT country_code FROM country_names
        WHERE country_name IN (SELECT country FROM measurements)
    )
    FROM arrivals
    UNION ALL
    SELECT 'demographics', i94addr, i94addr IN (SELECT state_code FROM complete_demographics)
    FROM arrivals
)
SELECT
    links.link,
    count(tests.link) FILTER (key IS NULL) AS null_keys,
    count(key) FILTER (found) AS matched,
    count(key) FILTER (found IS NOT TRUE) AS orphans,
    count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_values
FROM unnest(['calendar', 'country', 'temperature', 'demographics']) links (link)
LEFT JOIN tests ON tests.link = links.link
GROUP BY ALL
