-- uses: decoded_2018_trips leg_lists
SELECT src_row, survey_household_id AS ident, survey_person_id AS np, survey_trip_id AS nd,
       if(chain_5 LIKE '%ptcar%', 'pt_car', 'car_pt') AS intermode_5, len(modes) AS legs
FROM decoded_2018_trips
JOIN leg_lists USING (survey_household_person_id, survey_trip_id)
WHERE chain_5 LIKE '%car%' AND chain_5 LIKE '%pt%'
