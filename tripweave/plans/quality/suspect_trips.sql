-- uses: clean_2018_trips
SELECT src_row, person_id,
       (arrival_time - departure_time < 0) IS TRUE AS runs_backwards,
       (euclidean_distance <= 0) IS TRUE AS bad_distance,
       (arrival_time > departure_time AND euclidean_distance > 50 * (arrival_time - departure_time)) IS TRUE
           AS too_fast,
       (departure_time < lag(arrival_time) OVER diary) IS TRUE AS overlaps_previous,
       (origin_departement_id <> lag(destination_departement_id) OVER diary) IS TRUE AS jumps_department
FROM clean_2018_trips
WINDOW diary AS (PARTITION BY person_id ORDER BY survey_trip_id, src_row)
QUALIFY runs_backwards OR bad_distance OR too_fast OR overlaps_previous OR jumps_department
