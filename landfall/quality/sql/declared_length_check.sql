WITH cells AS (
    SELECT 'city_demographics' AS table_name, column_name, value
    FROM (SELECT city, state, state_code, race FROM city_demographics)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airport_codes', column_name, value
    FROM airport_codes UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    declared_length,
    max(length(value))::INT AS longest,
    count(*) FILTER (length(value) > declared_length) AS too_long
FROM (
    VALUES
        ('city_demographics', 'city', 50), ('city_demographics', 'state', 50),
        ('city_demographics', 'state_code', 30), ('city_demographics', 'race', 40),
        ('airport_codes', 'continent', 50), ('airport_codes', 'coordinates', 50),
        ('airport_codes', 'gps_code', 40), ('airport_codes', 'ident', 30),
        ('airport_codes', 'iso_country', 30), ('airport_codes', 'iso_region', 30),
        ('airport_codes', 'local_code', 30), ('airport_codes', 'municipality', 50),
        ('airport_codes', 'name', 60), ('airport_codes', 'type', 40)
) declared (table_name, column_name, declared_length)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
