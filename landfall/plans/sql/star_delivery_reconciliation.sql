-- uses: csv_lines, arrivals_csv_ingest, delivered_airports
-- uses: readable_temperatures, delivered_temperatures
-- uses: readable_demographics, delivered_demographics
WITH filled_arrivals AS (
    SELECT file_name FROM arrivals_csv_ingest
    WHERE concat(*COLUMNS(* EXCLUDE (file_name, occup, entdepu, insnum))) <> ''
), steps(table_name, file_name, step) AS (
    SELECT table_name, file_name, if(line_no = 1, 'header', 'read') FROM csv_lines
    UNION ALL SELECT 'airport_json_lines', file_name, 'read' FROM airport_json_lines
    UNION ALL SELECT 'arrival_csv_lines', file_name, 'readable' FROM arrivals_csv_ingest
    UNION ALL SELECT 'temperature_csv_lines', file_name, 'readable' FROM readable_temperatures
    UNION ALL SELECT 'demographics_csv_lines', file_name, 'readable' FROM readable_demographics
    UNION ALL SELECT 'airport_json_lines', file_name, 'readable' FROM delivered_airports
    UNION ALL SELECT 'arrival_csv_lines', file_name, 'kept' FROM filled_arrivals
    UNION ALL SELECT 'temperature_csv_lines', file_name, if(row_number() OVER (
        PARTITION BY dt, city, country ORDER BY file_name, line_no) = 1, 'kept', 'repeat')
    FROM delivered_temperatures
    UNION ALL SELECT 'demographics_csv_lines', file_name, if(row_number() OVER (
        PARTITION BY city, state, state_code, race
        ORDER BY file_name, line_no) = 1, 'kept', 'repeat')
    FROM delivered_demographics
    UNION ALL SELECT 'airport_json_lines', file_name, if(row_number() OVER (
        PARTITION BY gps_code, local_code ORDER BY file_name, line_no) = 1, 'kept', 'repeat')
    FROM delivered_airports
)
SELECT
    table_name,
    file_name,
    count(*) FILTER (step = 'read') AS lines,
    lines - count(*) FILTER (step = 'readable') AS rejected,
    lines - rejected - count(*) FILTER (step IN ('kept', 'repeat')) AS dropped_missing,
    count(*) FILTER (step = 'repeat') AS dropped_repeats,
    count(*) FILTER (step = 'kept') AS kept
FROM steps
GROUP BY table_name, file_name
