SELECT src_row,
       ident AS survey_household_id,
       np AS survey_person_id,
       nd AS survey_trip_id,
       ident || '_' || np AS survey_household_person_id,
       left(resdep, 2) AS departement_id,
       if(ordep IS NULL, NULL, split_part(ordep, '.', 1)) AS origin_departement_id,
       if(destdep IS NULL, NULL, split_part(destdep, '.', 1)) AS destination_departement_id,
       if(isnan(poids), NULL, poids) AS trip_weight,
       if(isnan(dportee), NULL, dportee) * 1000 AS euclidean_distance,
       if(isnan(orhor), NULL, orhor) * 60 AS departure_time,
       if(isnan(desthor), NULL, desthor) * 60 AS arrival_time,
       CASE modp_h7
           WHEN 'A1_TC' THEN 'pt'
           WHEN 'A2_Voiture conducteur' THEN 'car'
           WHEN 'A3_Voiture passger' THEN 'car_passenger'
           WHEN 'A4_2RM' THEN '2RM'
           WHEN 'A5_Vélo' THEN 'bike'
           WHEN 'A7_Marche' THEN 'walk'
           ELSE 'other'
       END AS mode_7,
       CASE mode_7 WHEN '2RM' THEN 'car' WHEN 'other' THEN 'pt' ELSE mode_7 END AS mode_5
FROM raw18_trips
WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL
