-- uses: linked_persons linked_trips untimed_persons repair_trip_times
SELECT person_id, household_id, nquest AS survey_household_id, np AS survey_person_id,
       if(isnan(poidsp), NULL, poidsp) AS person_weight,
       person_weight AS trip_weight,
       age,
       CASE sexe WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
       resdep AS departement_id,
       (occp IN (1, 2)) IS TRUE AS employed,
       (occp IN (3, 4, 5)) IS TRUE AS studies,
       (permvp = 1 OR perm2rm = 1) IS TRUE AS has_license,
       (abontc > 1) IS TRUE AS has_pt_subscription,
       coalesce(nbdepl, 0) AS number_of_trips,
       coalesce(cs8, 8) AS socioprofessional_class,
       person_id IN (
           SELECT person_id FROM linked_trips SEMI JOIN repair_trip_times USING (trip_id) WHERE modp_h7 = 3
       ) AS is_passenger
FROM linked_persons ANTI JOIN untimed_persons USING (person_id)
