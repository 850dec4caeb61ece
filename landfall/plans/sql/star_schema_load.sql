-- uses: arrivals, country_dimension_load, complete_demographics
SELECT *, if(row_count = 0, 'failed', 'passed') AS status
FROM (
    SELECT 't_immigration_fact' AS table_name, count(*) AS row_count FROM arrivals
    UNION ALL
    SELECT 't_immigration_calendar', count(*) FROM (SELECT DISTINCT arrival_date FROM arrivals)
    UNION ALL
    SELECT 't_country', count(*) FROM country_dimension_load
    UNION ALL
    SELECT 't_us_demographics', count(*)
    FROM (SELECT DISTINCT city, state, state_code, race FROM complete_demographics)
    UNION ALL
    SELECT 't_air_traffic', count(*) FROM (SELECT DISTINCT gps_code, local_code FROM airport_codes)
)
