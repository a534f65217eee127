-- uses: decoded_2018_legs clean_2018_persons
SELECT src_row, person_id, mode_route_5, mode_route_7, survey_household_id, survey_person_id,
       survey_household_person_id, survey_trip_id, survey_route_id
FROM decoded_2018_legs
JOIN clean_2018_persons USING (survey_household_person_id)
