-- uses: linked_trips repair_trip_times clean_2010_persons purpose_book
WITH decoded AS (
    SELECT r.*, p.household_id, survey_household_id, survey_person_id, person_weight, nd, ordep, destdep, dportee,
           modp_h7, coalesce(a.purpose, 'other') AS reported_before, coalesce(b.purpose, 'other') AS following_purpose
    FROM repair_trip_times r
    JOIN clean_2010_persons p USING (person_id)
    JOIN linked_trips USING (trip_id)
    LEFT JOIN purpose_book a ON a.code = ormot_h9
    LEFT JOIN purpose_book b ON b.code = destmot_h9
)
SELECT trip_id, person_id, household_id, survey_household_id, survey_person_id, nd AS survey_trip_id,
       person_weight AS trip_weight,
       CASE WHEN modp_h7 IN (2, 4) THEN 'car'
            WHEN modp_h7 = 3 THEN 'car_passenger'
            WHEN modp_h7 = 5 THEN 'bike'
            WHEN modp_h7 = 7 THEN 'walk'
            ELSE 'pt'
       END AS mode,
       coalesce(lag(following_purpose) OVER diary, reported_before) AS preceding_purpose,
       following_purpose,
       ordep AS origin_departement_id,
       destdep AS destination_departement_id,
       if(isnan(dportee), NULL, dportee) * 1000 AS euclidean_distance,
       departure_time,
       arrival_time,
       arrival_time - departure_time AS trip_duration,
       lead(departure_time) OVER diary - arrival_time AS activity_duration,
       lag(trip_id) OVER diary IS NULL AS is_first_trip,
       lead(trip_id) OVER diary IS NULL AS is_last_trip
FROM decoded
WINDOW diary AS (PARTITION BY person_id ORDER BY trip_id)
