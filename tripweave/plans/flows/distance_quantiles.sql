-- uses: filter_2018_trips
WITH stacked AS (
    SELECT unnest([departement_id, 'all']) AS departement_id, mode_7, euclidean_distance AS metres, trip_weight
    FROM filter_2018_trips
    WHERE euclidean_distance IS NOT NULL AND trip_weight > 0
), running AS (
    SELECT *, sum(trip_weight) OVER (cell ORDER BY metres) / sum(trip_weight) OVER cell + 1e-9 AS reached
    FROM stacked
    WINDOW cell AS (PARTITION BY departement_id, mode_7)
)
SELECT departement_id, mode_7, count(*) AS trips,
       min(metres) FILTER (WHERE reached > 0.25) AS p25,
       min(metres) FILTER (WHERE reached > 0.50) AS p50,
       min(metres) FILTER (WHERE reached > 0.75) AS p75,
       min(metres) FILTER (WHERE reached > 0.95) AS p95
FROM running
GROUP BY ALL
