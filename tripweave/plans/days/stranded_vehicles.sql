-- uses: filter_2010_trips
WITH cut AS (
    SELECT *, 1 + count(*) FILTER (WHERE following_purpose = 'home') OVER earlier AS tour
    FROM filter_2010_trips
    WINDOW earlier AS (PARTITION BY person_id ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tours AS (
    SELECT person_id, tour, list(cut ORDER BY trip_id) AS trips FROM cut GROUP BY person_id, tour
), judged AS (
    SELECT person_id, tour::INTEGER AS tour_no, trips[1].mode AS vehicle, trips[1].trip_weight AS trip_weight,
           if(trips[-1].following_purpose = 'home', trips[-1].mode, NULL) AS return_mode,
           coalesce(return_mode <> vehicle, false) AS is_stranded, trips
    FROM tours
    WHERE trips[1].preceding_purpose = 'home' AND trips[1].mode IN ('car', 'bike')
)
SELECT * EXCLUDE (trips, last_use), last_use.trip_id AS left_trip_id,
       last_use.destination_departement_id AS left_departement_id, last_use.following_purpose AS left_purpose,
       last_use.arrival_time AS left_time
FROM (SELECT *, [trip FOR trip IN trips IF is_stranded AND trip.mode = vehicle][-1] AS last_use FROM judged)
