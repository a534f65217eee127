-- uses: clean_2018_trips filter_2018_persons
SELECT * FROM clean_2018_trips SEMI JOIN filter_2018_persons USING (person_id)
