-- uses: timed_2018_trips
SELECT * EXCLUDE (departure_time, arrival_time, is_passenger) FROM timed_2018_trips
