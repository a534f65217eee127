-- uses: classified_trips
SELECT mode_7 AS reported_mode,
       CASE WHEN modes IS NULL THEN 'none'
            WHEN list_contains(modes, 'pt') THEN 'pt'
            WHEN list_contains(modes, 'car') THEN 'car'
            WHEN list_contains(modes, 'car_passenger') THEN 'car_passenger'
            WHEN list_contains(modes, '2RM') THEN '2RM'
            WHEN list_contains(modes, 'bike') THEN 'bike'
            WHEN list_has_any(modes, ['other', 'outside']) THEN 'other'
            ELSE 'walk'
       END AS implied_mode,
       count(*) AS trips,
       coalesce(sum(trip_weight), 0) AS nb_trips_W
FROM classified_trips
GROUP BY ALL
