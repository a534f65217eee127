-- uses: classified_trips
WITH stacked AS (
    SELECT person_id, trip_weight,
           unnest(['mode_5', 'intermode_5', 'mode_7', 'intermode_7']) AS classification,
           unnest([mode_5, intermode_5, mode_7, intermode_7]) AS mode
    FROM classified_trips
)
SELECT classification, mode, count(*) AS trips, count(trip_weight) AS weighted_rows,
       count(DISTINCT person_id) AS persons, coalesce(sum(trip_weight), 0) AS total_weight
FROM stacked
GROUP BY ALL
