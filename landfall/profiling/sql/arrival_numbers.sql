-- One row per value in the numeric arrival columns, and a null for each of those columns.
SELECT column_name, value
FROM (
    SELECT COLUMNS(
        '^(cicid|admnum|i94(yr|mon|cit|res|mode|bir|visa)|arrdate|depdate|count|biryear)$'
    )::DOUBLE
    FROM (FROM i94_arrivals UNION ALL BY NAME SELECT NULL::BIGINT AS cicid)
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
