-- uses: classified_trips
WITH banded AS (
    SELECT departement_id AS home, intermode_5 AS mode, trip_weight, euclidean_distance,
           CASE WHEN euclidean_distance IS NULL THEN 'unknown'
                WHEN euclidean_distance < 1000 THEN 'under_1km'
                WHEN euclidean_distance < 5000 THEN '1_5km'
                WHEN euclidean_distance < 20000 THEN '5_20km'
                ELSE '20km_plus'
           END AS band,
           CASE WHEN departure_time >= 25200 AND departure_time < 32400 THEN 'am_peak'
                WHEN departure_time >= 57600 AND departure_time < 68400 THEN 'pm_peak'
                ELSE 'off_peak'
           END AS period
    FROM classified_trips
), cells AS (
    SELECT coalesce(home, 'all') AS departement_id, coalesce(band, 'all') AS distance_band,
           coalesce(period, 'all') AS day_period, mode, count(*) AS trips,
           coalesce(sum(trip_weight), 0) AS nb_trips_W,
           coalesce(sum(trip_weight * euclidean_distance / 1000), 0) AS weighted_km
    FROM banded
    GROUP BY mode, CUBE (home, band, period)
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER cell, 0) AS percentage,
       100 * weighted_km / nullif(sum(weighted_km) OVER cell, 0) AS km_percentage
FROM cells
WINDOW cell AS (PARTITION BY departement_id, distance_band, day_period)
