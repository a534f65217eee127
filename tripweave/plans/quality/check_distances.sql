-- uses: filter_2018_trips filter_2010_trips
SELECT 2018 AS survey, src_row AS trip_ref, person_id, survey_trip_id
FROM filter_2018_trips WHERE euclidean_distance IS NULL
UNION ALL
SELECT 2010, trip_id, person_id, survey_trip_id
FROM filter_2010_trips WHERE euclidean_distance IS NULL
