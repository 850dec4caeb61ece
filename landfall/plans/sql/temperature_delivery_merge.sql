-- uses: readings, delivered_temperatures
SELECT
    coalesce(new.dt, old.dt) AS dt,
    coalesce(new.city, old.city) AS city,
    coalesce(new.country, old.country) AS country,
    coalesce(new.average_temperature, old.average_temperature) AS average_temperature,
    CASE
        WHEN old.average_temperature IS NULL THEN 'inserted'
        WHEN old.average_temperature <> new.average_temperature THEN 'updated'
        ELSE 'kept'
    END AS action
FROM readings old
FULL JOIN (
    SELECT *
    FROM delivered_temperatures
    QUALIFY row_number() OVER (
        PARTITION BY dt, city, country ORDER BY file_name DESC, line_no DESC
    ) = 1
) new
    ON old.dt IS NOT DISTINCT FROM new.dt
    AND old.city IS NOT DISTINCT FROM new.city
    AND old.country IS NOT DISTINCT FROM new.country
