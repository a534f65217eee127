-- uses: classified_trips
WITH spelt AS (
    SELECT mode_7, trip_weight,
           array_to_string([m FOR m, i IN modes IF i = 1 OR m <> modes[i - 1]], '>') AS leg_sequence
    FROM classified_trips
), counted AS (
    SELECT mode_7, coalesce(leg_sequence, 'none') AS leg_sequence, count(*) AS trips,
           coalesce(sum(trip_weight), 0) AS nb_trips_W
    FROM spelt
    GROUP BY ALL
)
SELECT mode_7, row_number() OVER (PARTITION BY mode_7 ORDER BY trips DESC, leg_sequence)::INTEGER AS sequence_rank,
       leg_sequence, trips, nb_trips_W
FROM counted
QUALIFY sequence_rank <= 10
