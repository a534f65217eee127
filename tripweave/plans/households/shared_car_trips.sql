-- uses: filter_2010_trips linked_trips
WITH located AS (
    SELECT t.*, orcomm FROM filter_2010_trips t JOIN linked_trips USING (trip_id)
)
SELECT p.trip_id, p.household_id, d.trip_id AS driver_trip_id, d.person_id AS driver_person_id,
       abs(d.departure_time - p.departure_time) AS gap_seconds
FROM located p
LEFT JOIN located d
    ON d.mode = 'car' AND d.household_id = p.household_id AND d.orcomm = p.orcomm
    AND d.survey_person_id <> p.survey_person_id AND abs(d.departure_time - p.departure_time) <= 600
WHERE p.mode = 'car_passenger'
QUALIFY row_number() OVER (PARTITION BY p.trip_id ORDER BY gap_seconds, d.trip_id) = 1
