-- The distinct names of each numeric country code.
SELECT DISTINCT try_cast(code AS DOUBLE) AS country_code, name AS country_name
FROM country_codes
WHERE regexp_full_match(code, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
