-- uses: commune_trips filter_2018_trips
WITH RECURSIVE seed AS (
    SELECT orcomm, destcomm, sum(trip_weight) AS seed_weight FROM commune_trips WHERE trip_weight > 0 GROUP BY ALL
), later AS (
    SELECT * FROM filter_2018_trips WHERE trip_weight > 0
), targeted AS (
    SELECT *,
           (SELECT coalesce(sum(trip_weight), 0) FROM later WHERE origin_departement_id = left(orcomm, 2))
               * sum(seed_weight) OVER (PARTITION BY orcomm)
               / sum(seed_weight) OVER (PARTITION BY left(orcomm, 2)) AS leaving,
           (SELECT coalesce(sum(trip_weight), 0) FROM later WHERE destination_departement_id = left(destcomm, 2))
               * sum(seed_weight) OVER (PARTITION BY destcomm)
               / sum(seed_weight) OVER (PARTITION BY left(destcomm, 2)) AS arriving
    FROM seed
), fitted AS (
    SELECT *, seed_weight AS weight, 0 AS step FROM targeted
    UNION ALL
    SELECT orcomm, destcomm, seed_weight, leaving, arriving,
           coalesce(weight * if(step % 2 = 0, leaving, arriving)
               / nullif(sum(weight) OVER (PARTITION BY if(step % 2 = 0, orcomm, destcomm)), 0), 0),
           step + 1
    FROM fitted
    WHERE step < 40
)
SELECT orcomm AS origin_commune_id, destcomm AS destination_commune_id, seed_weight, weight AS balanced_weight
FROM fitted
WHERE step = 40
