-- uses: classified_trips
SELECT src_row, person_id, survey_trip_id, trip_weight, chain_5, intermode_5, chain_7, intermode_7
FROM classified_trips
