-- uses: classified_trips
WITH mixed AS (
    SELECT *, lead(src_row) OVER diary AS next_row, lead(departure_time) OVER diary - arrival_time AS pause,
           lead(intermode_7) OVER diary AS next_class
    FROM classified_trips
    WHERE intermode_7 IN ('car_pt', 'pt_car')
    WINDOW diary AS (PARTITION BY person_id ORDER BY survey_trip_id, src_row)
)
SELECT src_row, person_id, trip_weight,
       if(next_class = 'pt_car' AND pause >= 0, next_row, NULL) AS return_row,
       if(next_class = 'pt_car' AND pause >= 0, pause, NULL) AS away_seconds
FROM mixed
WHERE intermode_7 = 'car_pt'
