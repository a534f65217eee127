-- uses: leg_code_book
SELECT src_row,
       coalesce(mode, 'other') AS mode_route_7,
       CASE mode_route_7 WHEN '2RM' THEN 'car' WHEN 'other' THEN 'pt' ELSE mode_route_7 END AS mode_route_5,
       ident AS survey_household_id,
       np AS survey_person_id,
       ident || '_' || np AS survey_household_person_id,
       nd AS survey_trip_id,
       nt AS survey_route_id
FROM raw18_legs
LEFT JOIN leg_code_book ON code = split_part(moyen, ',', 1)
WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL
