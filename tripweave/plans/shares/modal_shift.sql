-- uses: filter_2010_trips filter_2010_persons filter_2018_trips
WITH stacked AS (
    SELECT 2010 AS survey, unnest([departement_id, 'all']) AS departement_id, mode, t.trip_weight
    FROM filter_2010_trips t JOIN filter_2010_persons USING (person_id)
    UNION ALL
    SELECT 2018, unnest([departement_id, 'all']), mode_5, trip_weight FROM filter_2018_trips
), sums AS (
    SELECT departement_id, mode,
           coalesce(sum(trip_weight) FILTER (WHERE survey = 2010), 0) AS weight_2010,
           coalesce(sum(trip_weight) FILTER (WHERE survey = 2018), 0) AS weight_2018
    FROM stacked GROUP BY ALL
)
SELECT *, 100 * weight_2010 / nullif(sum(weight_2010) OVER (PARTITION BY departement_id), 0) AS percentage_2010,
       100 * weight_2018 / nullif(sum(weight_2018) OVER (PARTITION BY departement_id), 0) AS percentage_2018,
       percentage_2018 - percentage_2010 AS shift_points
FROM sums
