-- Every raw arrival row with its decoded dates, and its residence code with null for NaN.
SELECT
    *,
    if(isnan(i94res), NULL, i94res) AS country_code,
    CASE WHEN isfinite(arrdate) AND arrdate <> 0 AND arrdate >= -715509 AND arrdate < 2936550
        THEN DATE '1960-01-01' + floor(arrdate)::INT END AS arrival_date,
    CASE WHEN isfinite(depdate) AND depdate <> 0 AND depdate >= -715509 AND depdate < 2936550
        THEN DATE '1960-01-01' + floor(depdate)::INT END AS departure_date,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile NOT LIKE '0000%'
        THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed_on,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto NOT LIKE '%0000'
        THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS admitted_until
FROM i94_arrivals
