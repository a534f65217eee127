-- uses: clean_2010_persons clean_2010_trips study_departments
SELECT person_id,
       count(trip_id) FILTER (WHERE origin.dep IS NULL OR destination.dep IS NULL) AS outside_trips,
       bool_or(home.dep IS NULL) AS is_non_resident
FROM clean_2010_persons
LEFT JOIN clean_2010_trips USING (person_id)
LEFT JOIN study_departments home ON home.dep = departement_id
LEFT JOIN study_departments origin ON origin.dep = origin_departement_id
LEFT JOIN study_departments destination ON destination.dep = destination_departement_id
GROUP BY person_id
HAVING outside_trips > 0 OR is_non_resident
