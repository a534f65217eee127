-- uses: classified_trips
WITH changes AS (
    SELECT trip_weight, unnest(rides[:-2]) AS from_mode, unnest(rides[2:]) AS to_mode
    FROM (SELECT trip_weight, [m FOR m IN modes IF m <> 'walk'] AS rides FROM classified_trips)
    WHERE len(rides) > 1
), sums AS (
    SELECT from_mode, to_mode, count(*) AS transfers, coalesce(sum(trip_weight), 0) AS weighted_transfers
    FROM changes GROUP BY ALL
)
SELECT *, 100 * weighted_transfers / nullif(sum(weighted_transfers) OVER (), 0) AS percentage FROM sums
