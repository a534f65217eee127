-- uses: filter_2010_trips filter_2010_persons filter_2010_households
WITH stacked AS (
    SELECT mode, t.trip_weight,
           unnest(['sex', 'age_band', 'has_license', 'has_pt_subscription', 'income_class', 'purpose']) AS dimension,
           unnest([
               coalesce(sex, 'unknown'),
               CASE WHEN age < 18 THEN 'under_18' WHEN age < 35 THEN '18_34' WHEN age < 65 THEN '35_64'
                    ELSE '65_plus' END,
               has_license::VARCHAR, has_pt_subscription::VARCHAR, income_class::VARCHAR, following_purpose
           ]) AS group_value
    FROM filter_2010_trips t
    JOIN filter_2010_persons USING (person_id, household_id)
    JOIN filter_2010_households USING (household_id)
), sums AS (
    SELECT dimension, group_value, mode, count(*) AS trips, coalesce(sum(trip_weight), 0) AS nb_trips_W
    FROM stacked GROUP BY ALL
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER (PARTITION BY dimension, group_value), 0) AS percentage
FROM sums
