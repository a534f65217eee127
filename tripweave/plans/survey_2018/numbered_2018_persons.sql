-- uses: decoded_2018_trips
SELECT survey_household_person_id,
       row_number() OVER (ORDER BY min(src_row)) AS person_id,
       bool_or(departure_time IS NULL OR arrival_time IS NULL) AS is_incomplete
FROM decoded_2018_trips
GROUP BY survey_household_person_id
