-- uses: chained_trips filter_2018_persons
SELECT * FROM chained_trips SEMI JOIN filter_2018_persons USING (person_id)
