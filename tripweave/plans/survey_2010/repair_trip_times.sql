-- uses: linked_trips untimed_persons
WITH clock AS (
    SELECT person_id, trip_id, unnest([0, 1]) AS side, unnest([raw_departure, raw_arrival]) AS reading
    FROM linked_trips ANTI JOIN untimed_persons USING (person_id)
), falls AS (
    SELECT *, lag(reading) OVER (PARTITION BY person_id ORDER BY trip_id, side) - reading AS fall FROM clock
), unwrapped AS (
    SELECT *, reading + 86400 * sum(if(fall > 43200, 1, 0)) OVER (PARTITION BY person_id ORDER BY trip_id, side) AS t
    FROM falls
), swapped AS (
    SELECT person_id, trip_id, min(t) AS leaves, max(t) AS arrives FROM unwrapped GROUP BY ALL
), queued AS (
    SELECT *, max(arrives) OVER earlier AS busy
    FROM swapped
    WINDOW earlier AS (PARTITION BY person_id ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trip_id, person_id, if(leaves < busy, busy, leaves) AS departure_time, arrives AS arrival_time,
       departure_time <> raw_departure OR arrival_time <> raw_arrival AS is_repaired
FROM queued JOIN linked_trips USING (trip_id, person_id)
WHERE busy IS NULL OR arrives >= busy
UNION ALL
SELECT trip_id, person_id, raw_departure, raw_arrival, false
FROM linked_trips SEMI JOIN untimed_persons USING (person_id)
