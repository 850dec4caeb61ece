-- The arrivals with the climate of their country of residence.
-- uses: arrivals, homes
SELECT
    arrivals.*,
    CASE
        WHEN average_temperature IS NULL THEN 'unknown'
        WHEN average_temperature >= 16 THEN 'warm'
        WHEN average_temperature >= 8 THEN 'mild'
        ELSE 'cold'
    END AS climate
FROM arrivals LEFT JOIN homes USING (country_code)
