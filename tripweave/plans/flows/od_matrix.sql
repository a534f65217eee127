-- uses: filter_2018_trips
SELECT origin_departement_id, destination_departement_id, mode, count(*) AS trips,
       coalesce(sum(trip_weight), 0) AS nb_trips_W,
       100 * nb_trips_W / nullif(sum(sum(trip_weight)) OVER (PARTITION BY origin_departement_id, mode), 0)
           AS origin_percentage,
       sum(trip_weight * euclidean_distance) FILTER (WHERE trip_weight > 0)
           / sum(trip_weight) FILTER (WHERE trip_weight > 0 AND euclidean_distance IS NOT NULL) AS mean_distance
FROM (SELECT *, unnest([mode_5, 'all']) AS mode FROM filter_2018_trips)
GROUP BY origin_departement_id, destination_departement_id, mode
