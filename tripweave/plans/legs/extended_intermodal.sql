-- uses: classified_trips
WITH candidates AS (
    SELECT src_row, trip_weight, modes, array_to_string(modes, ' ') AS spelt,
           unnest(['car_passenger', '2RM', 'bike']) AS feeder
    FROM classified_trips
)
SELECT src_row, feeder,
       CASE feeder
           WHEN 'car_passenger' THEN if(spelt LIKE '%pt%car_passenger%', 'pt_carp', 'carp_pt')
           WHEN '2RM' THEN if(spelt LIKE '%2RM%pt%2RM%', '2r_pt_2r', '2r_pt_OR_pt_2r')
           ELSE if(spelt LIKE '%bike%pt%bike%', 'bicycle_pt_bicycle', 'bicycle_pt_OR_pt_bicycle')
       END AS intermode,
       trip_weight
FROM candidates
WHERE list_contains(modes, 'pt') AND list_contains(modes, feeder)
