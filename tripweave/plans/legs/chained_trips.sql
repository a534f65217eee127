-- uses: clean_2018_trips leg_lists
SELECT *,
       CASE WHEN chain_5 LIKE '%ptcar%' THEN 'pt_car' WHEN chain_5 LIKE '%carpt%' THEN 'car_pt' ELSE mode_5 END
           AS intermode_5,
       CASE WHEN chain_7 LIKE '%ptcar%' THEN 'pt_car' WHEN chain_7 LIKE '%carpt%' THEN 'car_pt' ELSE mode_7 END
           AS intermode_7
FROM clean_2018_trips
LEFT JOIN leg_lists USING (survey_household_person_id, survey_trip_id)
