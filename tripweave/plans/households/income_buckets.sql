-- uses: clean_2010_households linked_households
WITH incomes AS (
    SELECT household_id,
           if(isnan(household_income), NULL, household_income) / round(consumption_units, 1) AS income_per_unit
    FROM clean_2010_households JOIN linked_households USING (household_id)
)
SELECT *,
       len([
           bound FOR bound IN [800, 1200, 1600, 2000, 2400, 3000, 3500, 4500, 5500, 1000000]
           IF income_per_unit IS NULL OR bound < income_per_unit
       ])::INTEGER AS income_bucket
FROM incomes
