-- uses: arrivals, measurements, readings, complete_demographics
SELECT
    table_name,
    rows_in,
    rows_in - complete AS dropped_missing,
    complete - rows_out AS dropped_repeats,
    rows_out
FROM (
    VALUES
        (
            'i94_arrivals',
            (SELECT count(*) FROM i94_arrivals),
            (SELECT count(*) FROM arrivals),
            (SELECT count(*) FROM arrivals)
        ),
        (
            'city_temperatures',
            (SELECT count(*) FROM city_temperatures),
            (SELECT count(*) FROM measurements),
            (SELECT count(*) FROM readings)
        ),
        (
            'city_demographics',
            (SELECT count(*) FROM city_demographics),
            (SELECT count(*) FROM complete_demographics),
            (SELECT count(DISTINCT [city, state, state_code, race]) FROM complete_demographics)
        ),
        (
            'airport_codes',
            (SELECT count(*) FROM airport_codes),
            (SELECT count(*) FROM airport_codes),
            (SELECT count(DISTINCT [gps_code, local_code]) FROM airport_codes)
        )
) counts (table_name, rows_in, complete, rows_out)
