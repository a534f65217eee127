-- uses: timed_2018_trips
SELECT at_seconds::INTEGER AS at_seconds, mode_5, count(*) AS trips, coalesce(sum(trip_weight), 0) AS nb_trips_W
FROM (SELECT *, unnest(generate_series(0, 172800, 900)) AS at_seconds FROM timed_2018_trips)
WHERE departure_time <= at_seconds AND at_seconds < arrival_time
GROUP BY ALL
