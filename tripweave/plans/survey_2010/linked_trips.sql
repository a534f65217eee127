-- uses: linked_persons
SELECT t.*, household_id, person_id,
       row_number() OVER (ORDER BY t.src_row, person_id) - 1 AS trip_id,
       orh::DOUBLE * 3600 + orm::DOUBLE * 60 AS raw_departure,
       desth::DOUBLE * 3600 + destm::DOUBLE * 60 AS raw_arrival
FROM raw10_trips t
JOIN linked_persons USING (nquest, np)
WHERE nd IS NOT NULL
