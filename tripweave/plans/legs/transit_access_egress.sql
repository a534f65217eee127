-- uses: classified_trips
WITH sides AS (
    SELECT trip_weight, len([m FOR m IN modes IF m = 'pt']) AS rides,
           modes[1:list_position(modes, 'pt') - 1] AS head,
           list_reverse(modes)[1:list_position(list_reverse(modes), 'pt') - 1] AS reversed_tail
    FROM classified_trips
    WHERE list_contains(modes, 'pt')
), pairs AS (
    SELECT coalesce(([m FOR m IN head IF m <> 'walk'])[-1], head[1], 'none') AS access_mode,
           coalesce(([m FOR m IN reversed_tail IF m <> 'walk'])[-1], reversed_tail[1], 'none') AS egress_mode,
           count(*) AS trips, sum(rides)::BIGINT AS boardings, coalesce(sum(trip_weight), 0) AS nb_trips_W
    FROM sides
    GROUP BY ALL
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER (), 0) AS percentage FROM pairs
