-- uses: linked_trips
SELECT DISTINCT person_id FROM linked_trips WHERE raw_departure IS NULL OR raw_arrival IS NULL
