-- uses: arrivals
SELECT
    cicid,
    arrival_date,
    departure_date,
    filed_on,
    admitted_until,
    (departure_date - arrival_date)::INT AS stay_days,
    (admitted_until - arrival_date)::INT AS allowed_days
FROM arrivals
