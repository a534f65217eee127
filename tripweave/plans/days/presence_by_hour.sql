-- uses: filter_2010_persons filter_2010_trips
WITH latest AS (
    SELECT p.person_id, person_weight, departement_id AS home, at_hour, max(trip_id) AS trip_id
    FROM (SELECT *, unnest(range(28))::INTEGER AS at_hour FROM filter_2010_persons) p
    LEFT JOIN filter_2010_trips t ON t.person_id = p.person_id AND departure_time <= at_hour * 3600
    GROUP BY ALL
)
SELECT at_hour,
       if(t.arrival_time > at_hour * 3600, t.origin_departement_id,
          coalesce(t.destination_departement_id, opening.origin_departement_id, home)) AS departement_id,
       if(t.arrival_time > at_hour * 3600, 'travel',
          coalesce(t.following_purpose, opening.preceding_purpose, 'home')) AS activity,
       count(*) AS persons,
       coalesce(sum(person_weight), 0) AS total_weight
FROM latest
LEFT JOIN filter_2010_trips t USING (trip_id)
LEFT JOIN filter_2010_trips opening ON opening.person_id = latest.person_id AND opening.is_first_trip
GROUP BY ALL
