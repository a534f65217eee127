-- uses: filter_2010_households
WITH owners AS (
    SELECT coalesce(departement_id, 'unknown') AS home, income_class::VARCHAR AS income, household_weight AS w,
           number_of_vehicles, number_of_bikes
    FROM filter_2010_households
    WHERE household_weight > 0
)
SELECT coalesce(home, 'all') AS departement_id, coalesce(income, 'all') AS income_class,
       count(*) AS households, sum(w) AS total_weight,
       sum(w * number_of_vehicles) / sum(w) AS vehicles_per_household,
       sum(w * number_of_bikes) / sum(w) AS bikes_per_household,
       sum(w * if(number_of_vehicles > 0, 100, 0)) / sum(w) AS motorised_percentage
FROM owners
GROUP BY ROLLUP (home, income)
HAVING count(*) > 0
