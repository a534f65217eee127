-- uses: clean_2010_trips filter_2010_persons
SELECT * FROM clean_2010_trips SEMI JOIN filter_2010_persons USING (person_id)
