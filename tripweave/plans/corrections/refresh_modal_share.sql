-- uses: valid_corrections study_departments
WITH calendar AS (
    SELECT list(DISTINCT change_month) FROM valid_corrections
), known AS (
    SELECT * FROM (SELECT *, unnest((FROM calendar)) AS as_of_month FROM valid_corrections)
    WHERE change_month <= as_of_month
), merged AS (
    SELECT * FROM (SELECT *, unnest((FROM calendar)) AS as_of_month FROM raw18_trips)
    ANTI JOIN known USING (as_of_month, ident, np, nd)
    WHERE ident IS NOT NULL AND np IS NOT NULL AND nd IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY as_of_month, ident, np, nd ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind = 'upsert'
), judged AS (
    SELECT *,
           (NOT isnan(orhor) AND NOT isnan(desthor)
               AND left(resdep, 2) IN (FROM study_departments)
               AND split_part(ordep, '.', 1) IN (FROM study_departments)
               AND split_part(destdep, '.', 1) IN (FROM study_departments)) IS TRUE AS passes
    FROM merged
), sums AS (
    SELECT as_of_month,
           CASE WHEN modp_h7 IN ('A2_Voiture conducteur', 'A4_2RM') THEN 'car'
                WHEN modp_h7 = 'A3_Voiture passger' THEN 'car_passenger'
                WHEN modp_h7 = 'A5_Vélo' THEN 'bike'
                WHEN modp_h7 = 'A7_Marche' THEN 'walk'
                ELSE 'pt'
           END AS mode,
           count(*) AS trips, coalesce(sum(if(isnan(poids), NULL, poids)), 0) AS nb_trips_W
    FROM (SELECT * FROM judged QUALIFY bool_and(passes) OVER (PARTITION BY as_of_month, ident, np))
    GROUP BY ALL
)
SELECT *, 100 * nb_trips_W / nullif(sum(nb_trips_W) OVER (PARTITION BY as_of_month), 0) AS percentage FROM sums
