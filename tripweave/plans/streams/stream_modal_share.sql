-- uses: filter_2018_trips
SELECT mode_7 AS mode, count(*) AS trips, coalesce(sum(trip_weight), 0) AS nb_trips_W,
       100 * nb_trips_W / nullif(sum(sum(trip_weight)) OVER (), 0) AS percentage
FROM filter_2018_trips
GROUP BY mode_7
