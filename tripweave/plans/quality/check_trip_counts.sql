-- uses: linked_persons linked_trips
SELECT person_id, coalesce(nbdepl, 0) AS number_of_trips, count(trip_id) AS recorded_trips
FROM linked_persons
LEFT JOIN linked_trips USING (person_id)
GROUP BY person_id, nbdepl
HAVING number_of_trips <> recorded_trips
