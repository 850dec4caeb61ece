-- The columns of the four data sets, with their places.
SELECT table_name, column_name, column_index AS place
FROM duckdb_columns()
WHERE table_name IN ('i94_arrivals', 'city_temperatures', 'city_demographics', 'airport_codes')
