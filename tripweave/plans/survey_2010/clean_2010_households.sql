-- uses: linked_households linked_persons clean_2010_persons
WITH members AS (
    SELECT household_id, age, row_number() OVER (PARTITION BY household_id ORDER BY age DESC) AS seniority
    FROM linked_persons
), units AS (
    SELECT household_id, sum(CASE WHEN seniority = 1 THEN 1.0 WHEN age >= 14 THEN 0.5 ELSE 0.3 END) AS units
    FROM members GROUP BY household_id
)
SELECT household_id, nquest AS survey_household_id,
       if(isnan(poidsm), NULL, poidsm) AS household_weight,
       mnp AS household_size,
       resdep AS departement_id,
       nb_vd + nb_2rm AS number_of_vehicles,
       nb_velo AS number_of_bikes,
       if(revenu IS NULL OR revenu IN (11, 12), -1, revenu - 1) AS income_class,
       units::DOUBLE AS consumption_units
FROM linked_households
JOIN units USING (household_id)
SEMI JOIN clean_2010_persons USING (household_id)
