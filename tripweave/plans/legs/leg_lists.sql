-- uses: decoded_2018_legs
SELECT survey_household_person_id, survey_trip_id,
       list(mode_route_7 ORDER BY src_row) AS modes,
       string_agg(if(mode_route_5 IN ('car', 'pt'), mode_route_5, ''), '' ORDER BY src_row) AS chain_5,
       string_agg(if(mode_route_7 IN ('car', 'pt'), mode_route_7, ''), '' ORDER BY src_row) AS chain_7
FROM decoded_2018_legs
GROUP BY ALL
