-- uses: filter_2010_persons filter_2010_trips linked_trips
WITH steps AS (
    SELECT t.*, orcomm, destcomm, row_number() OVER day AS step,
           lead(t.departure_time) OVER day AS next_departure, lead(t.mode) OVER day AS next_mode
    FROM filter_2010_trips t JOIN linked_trips USING (trip_id)
    WINDOW day AS (PARTITION BY t.person_id ORDER BY trip_id)
), activities AS (
    SELECT person_id, step::INTEGER AS activity_no, following_purpose AS purpose,
           destination_departement_id AS departement_id, destcomm AS commune_id, arrival_time AS start_time,
           next_departure AS end_time, next_mode
    FROM steps
    UNION ALL
    SELECT person_id, 0, preceding_purpose, origin_departement_id, orcomm, NULL, departure_time, mode
    FROM steps WHERE step = 1
    UNION ALL
    SELECT person_id, 0, 'home', departement_id, NULL, NULL, NULL, NULL
    FROM filter_2010_persons ANTI JOIN steps USING (person_id)
)
SELECT * REPLACE (if(commune_id IN (SELECT depcom FROM raw_zones), commune_id, NULL) AS commune_id) FROM activities
