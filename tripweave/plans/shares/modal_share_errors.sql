-- uses: classified_trips
WITH cells AS (
    SELECT departement_id, survey_household_id, intermode_5 AS mode, coalesce(sum(trip_weight), 0) AS y
    FROM classified_trips GROUP BY ALL
), sampled AS (
    SELECT departement_id, survey_household_id, sum(y) AS w FROM cells GROUP BY ALL
), departments AS (
    SELECT departement_id, count(*) AS h, if(sum(w) > 0, sum(w), NULL) AS whole FROM sampled GROUP BY ALL
), shares AS (
    SELECT departement_id, mode, h, whole, sum(y) / whole AS p
    FROM cells JOIN departments USING (departement_id)
    GROUP BY departement_id, mode, h, whole
)
SELECT departement_id, mode, count(y) AS households, 100 * p AS percentage,
       100 / whole * sqrt(h / nullif(h - 1, 0) * sum(pow(coalesce(y, 0) - p * w, 2))) AS standard_error
FROM shares
JOIN sampled USING (departement_id)
LEFT JOIN cells USING (departement_id, survey_household_id, mode)
GROUP BY departement_id, mode, p, h, whole
