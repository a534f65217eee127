-- uses: chained_trips study_departments
WITH areas AS (
    SELECT dep AS area, dep FROM study_departments
    UNION ALL
    SELECT 'inner', dep FROM study_departments WHERE dep IN ('75', '92', '93', '94')
), inside AS (
    SELECT home.area, t.*
    FROM (SELECT *, count(*) OVER (PARTITION BY person_id) AS diary_length FROM chained_trips) t
    JOIN areas home ON home.dep = departement_id
    JOIN areas origin ON origin.area = home.area AND origin.dep = origin_departement_id
    JOIN areas destination ON destination.area = home.area AND destination.dep = destination_departement_id
    QUALIFY count(*) OVER (PARTITION BY home.area, person_id) = diary_length
), sums AS (
    SELECT area, intermode_5 AS mode, count(*) AS trips, coalesce(sum(trip_weight), 0) AS nb_trips_W
    FROM inside GROUP BY ALL
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER (PARTITION BY area), 0) AS percentage FROM sums
