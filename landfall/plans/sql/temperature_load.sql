-- uses: delivered_temperatures
SELECT * EXCLUDE (file_name, line_no)
FROM delivered_temperatures
QUALIFY row_number() OVER (PARTITION BY dt, city, country ORDER BY file_name, line_no) = 1
