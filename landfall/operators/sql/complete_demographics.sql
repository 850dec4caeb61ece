-- The demographics rows that have all five required figures.
SELECT * REPLACE (if(isnan(median_age), NULL, median_age) AS median_age)
FROM city_demographics
WHERE male_population IS NOT NULL AND female_population IS NOT NULL
    AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
    AND NOT isnan(average_household_size)
