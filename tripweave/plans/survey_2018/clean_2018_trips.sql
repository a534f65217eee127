-- uses: decoded_2018_trips clean_2018_persons
SELECT src_row, person_id, departement_id, trip_weight, mode_5, mode_7, origin_departement_id,
       destination_departement_id, euclidean_distance, survey_household_id, survey_person_id,
       survey_household_person_id, survey_trip_id, departure_time, arrival_time,
       mode_5 = 'car_passenger' AS is_passenger
FROM decoded_2018_trips
JOIN clean_2018_persons USING (survey_household_person_id)
