-- uses: arrivals
SELECT
    cicid AS immigrant_id, i94yr, i94mon, i94cit, i94res AS country_residence_code, i94port,
    arrival_date::VARCHAR AS arrdate, i94mode, i94addr AS state_code, depdate, i94bir, i94visa,
    "count", dtadfile, visapost, entdepa, entdepd, matflag, biryear, dtaddto, gender, airline,
    admnum, fltno, visatype
FROM arrivals
