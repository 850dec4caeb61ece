-- The demographics lines that decode cleanly and have all five required figures.
-- uses: readable_demographics
SELECT * FROM readable_demographics
WHERE male_population IS NOT NULL AND female_population IS NOT NULL
    AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
    AND average_household_size IS NOT NULL
