-- uses: filter_2010_persons filter_2010_trips
WITH person_days AS (
    SELECT person_id, departement_id, person_weight AS w,
           CASE WHEN employed THEN 'employed' WHEN studies THEN 'student' ELSE 'other' END AS status,
           count(trip_id) AS made,
           coalesce(sum(trip_duration), 0) / 60 AS spent,
           coalesce(sum(euclidean_distance), 0) / 1000 AS km
    FROM filter_2010_persons LEFT JOIN filter_2010_trips USING (person_id)
    WHERE person_weight > 0
    GROUP BY ALL
)
SELECT departement_id, status, count(*) AS persons,
       sum(w * made) / sum(w) AS trips_per_person,
       sum(w * spent) / sum(w) AS minutes_per_person,
       sum(w * km) / sum(w) AS km_per_person,
       sum(w * if(made > 0, 100, 0)) / sum(w) AS mobile_percentage
FROM person_days
GROUP BY ALL
