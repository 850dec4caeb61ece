-- The airport lines that are one complete JSON object.
SELECT
    file_name,
    line_no,
    record ->> 'ident' AS ident,
    record ->> 'type' AS type,
    record ->> 'name' AS name,
    record ->> 'elevation_ft' AS elevation_ft,
    record ->> 'continent' AS continent,
    record ->> 'iso_country' AS iso_country,
    record ->> 'iso_region' AS iso_region,
    record ->> 'municipality' AS municipality,
    record ->> 'gps_code' AS gps_code,
    record ->> 'iata_code' AS iata_code,
    record ->> 'local_code' AS local_code,
    record ->> 'coordinates' AS coordinates
FROM (SELECT *, if(json_valid(line_text), line_text, NULL) AS record FROM airport_json_lines)
WHERE json_type(record) = 'OBJECT'
