WITH whole AS (
    SELECT
        COLUMNS('^(cicid|i94port|i94addr|dtad.*|visa.*|occup|entdep.|matflag)$'),
        COLUMNS('^(gender|insnum|airline|admnum|fltno)$'),
        try_cast(floor(
            COLUMNS('^(i94(yr|mon|cit|res|mode|bir|visa)|arrdate|depdate|count|biryear)$')
        ) AS BIGINT) AS "\0"
    FROM i94_arrivals
)
SELECT
    cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
    i94visa, "count", dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear,
    dtaddto, gender, insnum, airline, admnum, fltno, visatype
FROM whole
