-- The filings that have a value outside the three sparse columns.
-- uses: filings
SELECT *
FROM filings
WHERE coalesce(cicid, admnum) IS NOT NULL
    OR coalesce(i94port, i94addr, dtadfile, visapost, entdepa, entdepd, matflag, dtaddto, gender,
        airline, fltno, visatype) IS NOT NULL
    OR NOT isnan(least(i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa,
        "count", biryear))
