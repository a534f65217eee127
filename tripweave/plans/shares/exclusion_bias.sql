-- uses: decoded_2018_trips clean_2018_trips filter_2018_trips
WITH staged AS (
    SELECT 'raw' AS stage, mode_5 AS mode, survey_household_person_id AS person, trip_weight FROM decoded_2018_trips
    UNION ALL SELECT 'cleaned', mode_5, survey_household_person_id, trip_weight FROM clean_2018_trips
    UNION ALL SELECT 'filtered', mode_5, survey_household_person_id, trip_weight FROM filter_2018_trips
), sums AS (
    SELECT stage, mode, count(person) AS trips, count(DISTINCT person) AS persons,
           coalesce(sum(trip_weight), 0) AS nb_trips_W
    FROM (SELECT DISTINCT unnest(['raw', 'cleaned', 'filtered']) AS stage, mode_5 AS mode FROM decoded_2018_trips)
    LEFT JOIN staged USING (stage, mode)
    GROUP BY ALL
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER (PARTITION BY stage), 0) AS percentage FROM sums
