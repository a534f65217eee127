-- uses: filter_2010_trips
WITH cut AS (
    SELECT *, 1 + count(*) FILTER (WHERE following_purpose = 'home') OVER earlier AS tour
    FROM filter_2010_trips
    WINDOW earlier AS (PARTITION BY person_id ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT person_id, tour::INTEGER AS tour_no, count(*) AS trips,
       first(departure_time ORDER BY trip_id) AS start_time,
       last(arrival_time ORDER BY trip_id) AS end_time,
       first(preceding_purpose ORDER BY trip_id) = 'home' AND last(following_purpose ORDER BY trip_id) = 'home'
           AS is_closed,
       first(following_purpose ORDER BY activity_duration DESC NULLS LAST, trip_id)
           FILTER (WHERE following_purpose <> 'home') AS main_purpose,
       first(mode ORDER BY euclidean_distance DESC NULLS LAST, trip_id) AS main_mode,
       coalesce(sum(euclidean_distance), 0) AS distance
FROM cut
GROUP BY person_id, tour
